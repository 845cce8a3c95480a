"""Small document tables that the tests build: odd rows, copies, clashing column names."""

SCHEMA = "doc_id long, text string, source string, h long, row string, size string"


def documents(spark, extra=()):
    """Made-up rows: NULLs in every column, empty and long text, ties, repeated rows."""
    long_text = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [
        (1, "Alpha beta GAMMA", "b", 1, "x", "s"), (2, "alpha beta gamma", "b", 1, "x", "s"),
        (3, "alpha  beta gamma", "a", None, None, None), (4, None, "a", 2, "y", "t"),
        (5, "", None, 2, "y", "t"), (6, " \t\n", None, 2, "y", "t"), (7, long_text, "a", 3, "z", "u"),
        (8, "ÉTÉ été", "c", 3, "z", "u"), (9, "Été été", "c", 3, "z", "u"), (9, "Été été", "c", 3, "z", "u"),
        (None, "no id", "c", None, None, None), (None, "No ID", None, None, None, None),
        *[(100 + i, "many copies of one line", "hot", i, None, None) for i in range(40)],
        *extra]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text):
    """Lower-case A-Z only."""
    return (text or "").encode().lower().decode()
