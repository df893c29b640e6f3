"""Small made-up documents for the operators on texts."""

WORDS = ("river stone cloud paper garden window silver market winter letter bridge candle forest harbor island "
         "kettle ladder mirror needle orange pencil rabbit saddle ticket velvet wagon yellow anchor basket copper").split()


def prose(seed: int, n: int) -> str:
    """``n`` words that differ from seed to seed."""
    state, out = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 12) % len(WORDS)])
    return " ".join(out)


def odd_documents(spark, extra=()):
    """Nulls, empty and long texts, repeated rows, and a column whose name an
    operator might use itself."""
    rows = [(1, "", "x"), (2, None, None), (3, prose(3, 40), "x"), (4, prose(3, 40), None), (5, " \n\t ", "x"),
            (6, prose(6, 30_000), "x"), (7, "Ünï cödé 中文 \U0001f600 don't  stop\n\n now ", "x"), (8, "one", "x"), *extra]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def empty_documents(spark):
    return odd_documents(spark).where("false")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
