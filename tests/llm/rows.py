"""Small made-up documents for the corpus operators' tests: copies, nulls, blanks and very long texts included."""

import random

COLUMNS = "doc_id long, text string, source string, size string, _copy int"


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count)]


def documents(spark):
    """Extra columns carry names that operators use themselves."""
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n\t ", "one", "one two",
             " ".join(words(2, 90)), "É" * 300 + " " + " ".join(words(3, 40)), " ".join(words(4, 20_000)),
             "\n".join([" ".join(words(5, 12)), " ".join(words(6, 12))]), " ".join(words(5, 12))]
    rows = [(i, t, [None, "b", "a", ""][i % 4], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
