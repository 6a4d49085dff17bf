"""Small document tables, made up for the tests: nulls, copies, long texts and clashing columns."""

import random

VOCABULARY = "the of and stone river light house green Night quiet seven a1b MIT license été größer 数据".split()


def texts(seed: int = 1, n: int = 60) -> list:
    r = random.Random(seed)
    made = [" ".join(r.choice(VOCABULARY) for _ in range(r.choice((3, 30, 90, 300)))) for _ in range(n)]
    made += [made[1] + "\n" + made[2], made[3], made[3] + " more", made[5][20:] + "\n\n" + made[6], "a " * 60, "", " \n\t", None]
    made.append("  ".join(made[:20]) * 3)  # long, and full of repeats
    return made


def table(spark, rows=None):
    """Documents with a null source and columns whose names operators might use themselves."""
    made = texts() if rows is None else rows
    rows = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None, "b")[i % 4], len(t or ""), "x", i, [i]) for i, t in enumerate(made)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "document string, turn int, leaks array<int>")
