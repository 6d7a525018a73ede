"""Chat formatting with loss masks, by DataFrame functions alone.

A declarative template names the marks around each turn, the roles whose text is
learned and the order in which roles may follow each other. Marks inside texts
are escaped, so formatted conversations can be read back without loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``naming`` text ``closing``; ``follows`` maps a role, or "" at the start, to the roles that may come next."""

    opening: str = "### "
    naming: str = ": "
    closing: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _marks(self) -> list[str]:
        return [self.opening, self.naming, self.closing.strip()]

    def escape(self, text: Column) -> Column:
        """Replace backslashes and marks by a backslash and a digit."""
        for i, mark in enumerate(["\\", *self._marks()]):
            text = F.replace(text, F.lit(mark), F.lit(f"\\{i}"))
        return text

    def unescape(self, text: Column) -> Column:
        for i, mark in reversed(list(enumerate(["\\", *self._marks()]))):
            text = F.replace(text, F.lit(f"\\{i}"), F.lit(mark))
        return text


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations given as rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns per conversation ``conv_id``, ``valid`` (whether its roles follow the
    template's order), and ``segments``: texts with a ``loss`` flag whose
    concatenation is the formatted conversation. Turns with equal or null numbers
    are ordered by role and text, nulls first; null roles and texts are empty.
    Other columns are ignored.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    grouped = turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("row")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("row"), _in_order).alias("rows"))
    # One step of the state machine: the state is the last role, or null once the order is broken.
    allowed = F.create_map(*[F.lit(f"{a}>{b}") if i == 0 else F.lit(True) for a, nexts in template.follows.items() for b in nexts for i in (0, 1)])
    state = F.aggregate("rows", F.lit(""), lambda last, row: F.when(F.element_at(allowed, F.concat(last, F.lit(">"), row.role)), row.role))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("rows", lambda row: F.array(
        segment(F.concat(F.lit(template.opening), template.escape(row.role), F.lit(template.naming)), F.lit(False)),
        segment(template.escape(row.text), row.role.isin(*template.learned)),
        segment(F.lit(template.closing), F.lit(False)))))
    return grouped.select("conv_id", state.isNotNull().alias("valid"), segments.alias("segments"))


def _in_order(a: Column, b: Column) -> Column:
    less = lambda x, y: F.when(x.isNull() & y.isNotNull() | (x < y), -1).when(y.isNull() & x.isNotNull() | (x > y), 1)
    return F.coalesce(less(a.turn, b.turn), less(a.role, b.role), less(a.text, b.text), F.lit(0))


def read_formatted(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read turns back from formatted conversations.

    Adds ``formatted`` (the whole text), ``turns`` (role and text of each) and
    ``learned`` (the unescaped text under the loss mask).
    """
    whole = F.array_join(F.col("segments.text"), "")
    parts = F.filter(F.split("formatted", _quoted(template.closing), -1), lambda part: part != "")
    body = lambda part: F.substring(part, F.lit(len(template.opening) + 1), F.length(part))
    role = lambda part: F.substring_index(body(part), template.naming, 1)
    text = lambda part: F.substring(body(part), F.length(role(part)) + len(template.naming) + 1, F.length(part))
    turns = F.transform(parts, lambda part: F.struct(template.unescape(role(part)).alias("role"), template.unescape(text(part)).alias("text")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text)), "")
    return formatted.withColumn("formatted", whole).withColumn("turns", turns).withColumn("learned", learned)


def _quoted(mark: str) -> str:
    return "\\Q" + mark + "\\E"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation's turns and learned text, read back from its formatted form."""
    read = read_formatted(format_conversations(turns))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
