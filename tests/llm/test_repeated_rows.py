"""Personal data in repeated rows, rows without an id and crowded mailboxes."""

from collections import Counter

from tidemark.llm import personal_data


def test_repeated_rows_and_rows_without_id_stay(spark):
    # Made-up personal data for the test; columns clash with names that the operator uses itself.
    rows = [(1, "ann.b7@mail3.example.com and 10.1.2.3", "x"), (1, "ann.b7@mail3.example.com and 10.1.2.3", "x"), (None, "to ann.b7@mail3.example.com", None), (2, None, "y")]
    df = spark.createDataFrame(rows, "row long, text string, found string")
    got = personal_data.replace_personal_data(df, "k").collect()
    assert Counter((r.row, r.found) for r in got) == Counter((r[0], r[2]) for r in rows)
    first, second = (r.text for r in got if r.row == 1)
    other = next(r.text for r in got if r.row is None)
    assert first == second and first.split(" and ")[0] == other.removeprefix("to ") != "ann.b7@mail3.example.com"


def test_surrogates_never_run_out(spark):
    # Every mailbox of one letter is taken, so surrogates must grow longer.
    taken = spark.range(26).selectExpr("'email' as kind", "concat(char(97 + id), '@example.com') as identity")
    rows = personal_data.assign_surrogates(taken, "k").collect()
    assert len({r.surrogate for r in rows}) == 26 and not {r.surrogate for r in rows} & {r.identity for r in rows}
    assert all(r.surrogate.endswith("@example.com") for r in rows)
