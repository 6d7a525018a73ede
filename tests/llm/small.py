"""Small tables for the tests."""


def documents(spark, rows):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, "x", -1, None) for i, text in rows], "doc_id long, text string, id string, n_words int, component_id string")
