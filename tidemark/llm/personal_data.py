"""Surrogates for personal data, by DataFrame functions alone.

Emails, network addresses, telephone and card numbers, secret keys and names of
persons are replaced by keyed surrogates of the same kind and format. One entity
gets the same surrogate wherever it stands, two entities never share one, and no
surrogate equals an entity that the texts really hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.names import GIVEN_NAMES, TITLES
from tidemark.llm.scratch import stored

#: Syllables of made-up surnames by script.
SURNAME_PARTS = {
    "latin": "bar den fal gor hal ker lan mer nor pel ros sten tam var wen zel".split(),
    "cyrillic": "бар вол гор дан зор кал лен мар нов пол рос сан тар фед хол шев".split(),
}


def _any_of(names: list[str]) -> str:
    """A pattern for any of the names, which branches on the first letters so that few of them are tried."""
    if len(names) < 4:
        return "|".join(sorted(names, reverse=True))
    rest: dict[str, list[str]] = {}
    for name in sorted(set(names), reverse=True):
        rest.setdefault(name[:1], []).append(name[1:])
    return "|".join(f"{first}(?:{_any_of(ends)})" for first, ends in rest.items())


_SURNAME = r"(?:(?:van|von|de|del|der|den|di|da|la|le|du|zu) ){0,3}(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+)?(?!\p{L})"
_GIVEN = rf"(?:{_any_of([name for names in GIVEN_NAMES.values() for name in names])})(?:-\p{{Lu}}\p{{Ll}}+)?(?: \p{{Lu}}\.)?"
#: Telephone numbers: with a country code; in North American, French, British, German and Spanish form; and any after a word for telephone.
_PHONES = [
    r"\+1[ .\-]?\(?[0-9]{3}\)?[ .\-]?[0-9]{3}[ .\-]?[0-9]{4}(?![0-9])",
    r"\+[0-9]{1,3}(?:\.[0-9]{1,4}){3,6}(?![0-9])",
    r"\+[0-9]{1,3}(?=(?:[ ()/\-]{0,4}[0-9]){6})[ \-]?(?:\(0\) ?)?\(?[0-9]{1,4}\)?(?:[ /\-]?[0-9]{2,4}){2,4}(?![0-9]|\.[0-9])",
    r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
    r"(?<![0-9.,\-])[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}(?![0-9]|[.\-][0-9])",
    r"(?<![0-9.,+\-])0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4}|[0-9]{8})(?![0-9]|[.\-][0-9])",
    r"(?<![0-9.,+\-])(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}(?: ?[/\-] ?| ))(?=(?:[ \-]?[0-9]){5})[0-9]{2,4}(?:[ \-]?[0-9]{2,4}){1,3}(?![0-9]|[.\-][0-9])",
    r"(?<![0-9.,+\-])(?:[6-9][0-9]{2}(?: [0-9]{2}){3}|[89][0-9] [0-9]{3}(?: [0-9]{2}){2})(?![0-9]|[., \-][0-9])",
    r"(?=[0-9(])(?<=(?:[Tt]el|[Pp]hone|[Ff]ax|[Mm]obile?|[Hh]andy|[Mm]óvil|[Tt]eléfono|[Tt]elefon|[Tt]éléphone|[Тт]ел|[Тт]елефон)[.:]{0,2} {0,2})\(?[0-9](?:[ ./()\-]{0,2}[0-9]){6,14}(?![0-9])",
]
#: Patterns by kind, the longer and more certain kinds first.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9][A-Za-z0-9._%+\-]*+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}",
    "key": r"(?<![0-9A-Za-z])(?:[0-9a-f]{40}|[0-9A-F]{40})(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ \-]?[0-9]{4}){3}(?![0-9])",
    "phone": "|".join(_PHONES),
    "person": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_GIVEN} {_SURNAME}|(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? )(?:\p{{Lu}}\p{{Ll}}+ )?{_SURNAME})",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
_NUMBERS = "|".join(f"(?:{PATTERNS[kind]})" for kind in ("key", "address", "card", "phone"))
# What every number and key holds: two digits with little between them, or the run of a key.
_NUMBER_SIGNS = r"[0-9][ ./()\-]{0,3}[0-9]|[0-9a-f]{40}|[0-9A-F]{40}"


def has_entity(text: Column) -> Column:
    """Whether a text holds an entity. Signs that the patterns imply are looked for first, as few texts hold them."""
    found = F.contains(text, F.lit("@")) & text.rlike(PATTERNS["email"]) | text.rlike(_NUMBER_SIGNS) & text.rlike(_NUMBERS) | text.rlike(PATTERNS["person"])
    return F.coalesce(found, F.lit(False))


def _kind(entity: Column) -> Column:
    """The kind of an entity without the text around it, which some telephone numbers and names are told by."""
    kind = F.when(entity.rlike(r"^[+(0-9]"), "phone").otherwise("person")
    for name in ("card", "address", "key", "email"):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _identity(kind: Column, entity: Column) -> Column:
    """What makes two spellings one entity: numbers without their separators, emails and keys in lower case."""
    return (F.when(kind.isin("card", "phone"), F.regexp_replace(entity, "[^0-9]", ""))
            .when(kind == "person", entity).otherwise(F.lower(entity)))


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(number, F.lit(len(values))) + 1).cast("int"))


def _surrogate(key: str) -> Column:
    """The surrogate of columns ``kind``, ``identity`` and ``attempt``."""
    seed = F.concat_ws("|", F.lit(key), "kind", "identity", F.col("attempt").cast("string"))
    draw = lambda part: F.abs(F.xxhash64(F.sha2(F.concat(seed, F.lit(f"|{part}")), 256)))
    # Enough keyed digits for any identity: each place draws its own from the digest of seed and place.
    places = F.split("identity", "")
    drawn = lambda c, i: F.abs(F.xxhash64(F.sha2(F.concat(seed, F.lit("|"), i.cast("string")), 256)))
    from_set = lambda letters, c, i: F.substring(F.lit(letters), (F.pmod(drawn(c, i), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
    digits = F.array_join(F.transform(places, lambda c, i: F.when(i == 0, c).otherwise(from_set("0123456789", c, i))), "")
    hexes = F.array_join(F.transform(places, lambda c, i: from_set("0123456789abcdef", c, i)), "")
    at = F.instr("identity", "@")
    email = F.array_join(F.transform(places, lambda c, i: F.when(i + 1 >= at, c).when(c.rlike("[0-9]"), from_set("0123456789", c, i))
                                     .when(c.rlike("[a-z]"), from_set("abcdefghijklmnopqrstuvwxyz", c, i)).otherwise(c)), "")
    # Short mailbox names and made-up surnames run out, so every fourth attempt makes them longer.
    longer = F.floor(F.col("attempt") / 4).cast("int")
    more = F.translate(F.substring(F.sha2(seed, 256), F.lit(1), longer), "0123456789", "ghijklmnop")
    email = F.concat(F.substring(email, F.lit(1), at - 1), more, F.substring(email, at, F.length(email)))
    address = F.concat_ws(".", *[(F.pmod(draw(i), F.lit(254)) + 1).cast("string") for i in range(4)])
    # Who is named by a title and surname alone stays so; a given name that is in no list gets one of any gender.
    first, person = F.regexp_extract("identity", r"^\p{L}+", 0), None
    for script, parts in SURNAME_PARTS.items():
        surname = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), longer + 2), lambda i: _pick(parts, drawn(None, i))), ""))
        lists = [names for (_, own), names in GIVEN_NAMES.items() if own == script]
        given = _pick(sum(lists, []), draw("given"))
        for names in lists:
            given = F.when(first.isin(names), _pick(names, draw("given"))).otherwise(given)
        full = F.when(F.col("identity").rlike(r"^\p{Lu}.* \p{Lu}"), F.concat_ws(" ", given, surname)).otherwise(surname)
        person = full if person is None else F.when(first.rlike(r"\p{IsCyrillic}"), full).otherwise(person)
    kind = F.col("kind")
    return (F.when(kind == "email", email).when(kind == "key", hexes).when(kind == "address", address)
            .when(kind.isin("card", "phone"), digits).otherwise(person))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct (``kind``, ``identity``) its own surrogate.

    Where two draw the same one, or one that is a real entity, the later of them
    draws again until none collides.
    """
    real = stored(entities.select("kind", "identity").distinct(), "entities")
    drawn = real.withColumn("attempt", F.lit(0))
    while True:
        drawn = stored(drawn.select("kind", "identity", "attempt").withColumn("surrogate", _surrogate(key)), "surrogates")
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "identity")
        taken = real.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.withColumn("place", F.row_number().over(order)).join(taken, ["kind", "surrogate"], "left")
        again = F.coalesce((F.col("place") > 1) | F.col("real"), F.lit(False))
        if judged.where(again).isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        drawn = judged.withColumn("attempt", F.col("attempt") + again.cast("int"))


def _in_format(kind: Column, entity: Column, surrogate: Column) -> Column:
    """Write a surrogate the way the entity was written: separators of numbers, and capitals of keys and emails."""
    digit = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), (i + 1).cast("int")), "[^0-9]", "")).cast("int")
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(surrogate, digit(i), F.lit(1))).otherwise(c)), "")
    return (F.when(kind.isin("card", "phone"), number)
            .when(kind.isin("key", "email") & (entity == F.upper(entity)), F.upper(surrogate)).otherwise(surrogate))


def replace_personal_data(documents: DataFrame, key: str, *, text_column: str = "text") -> DataFrame:
    """Replace every detected entity of ``text_column`` by its surrogate; ``key`` is secret and makes the choice repeatable.

    Returns the rows with all their columns, the text replaced. Rows need no
    distinct ids: repeated rows stay, and get the same surrogates. Null and empty
    texts, and texts without entities, stay as they are.
    """
    text, marked = F.col(f"`{text_column}`"), has_entity(F.col(f"`{text_column}`"))
    # The text itself is stored as the gaps between its entities; rows are told apart by a number stored with them.
    others = F.struct(*[F.lit("").alias(name) if name == text_column else F.col(f"`{name}`") for name in documents.columns])
    hit = stored(documents.where(marked).select(F.monotonically_increasing_id().alias("row"), others.alias("others"),
                                                F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("found"), F.split(text, ENTITY, -1).alias("gaps")),
                 "texts-with-entities")
    found = hit.select("row", F.posexplode("found").alias("place", "entity")).withColumn("kind", _kind(F.col("entity")))
    found = stored(found.withColumn("identity", _identity(F.col("kind"), F.col("entity"))), "found-entities")
    surrogates = assign_surrogates(found, key)
    written = (found.join(surrogates, ["kind", "identity"])
               .select("row", F.struct("place", _in_format(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("new")).alias("at"))
               .groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("new")))
    pieces = F.zip_with("gaps", F.col("new.new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = hit.join(written, "row").select(
        *[F.array_join(pieces, "").alias(name) if name == text_column else F.col("others")[name].alias(name) for name in documents.columns])
    return documents.where(~marked).unionByName(changed)
