"""Spelling variants: words one edit apart, found among the sorted rotations of all words.

Every word is closed by a mark and turned round at each place, so that what
follows a character comes first and what stands before it last: "word" gives
"rd$wo" at its third letter.  Words that differ in one replaced character have the same
rotation but for that character, which is last; a word with one character more
has such a rotation that equals a whole rotation of the shorter word.  Sorted
rotations that agree but for the skipped character thus stand together, and a
group holds no more words than the alphabet has letters and one, however common they are.

Only the distinct words of a corpus are turned, after their occurrences are
counted where the texts lie.
"""

from __future__ import annotations

from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.work import saved

LETTERS = "a-zA-ZÀ-ÿ"
# Longer rotations are compared by their digests.
_LONG = 64


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of letters, A-Z lower-cased, of ``least_length`` characters that occur ``least_count`` times."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    # counted as written first, so that only distinct words are lower-cased
    written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return written.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """(word, n, shared, cut, counts): rotations at each place, whole and (``cut``) without the character there.

    Leaving out either of two equal neighbours gives the same shorter word; ``counts`` holds for the first.
    """
    at, word = F.col("at"), F.col("word")
    before, after = F.left(word, at), F.substring(word, at + 1, F.length(word))
    letter = F.left(after, F.lit(1))
    whole = F.struct(F.concat(after, F.lit("$"), before).alias("shared"), F.lit(False).alias("cut"), F.lit(False).alias("counts"))
    cut = F.struct(F.concat(F.substring(after, F.lit(2), F.length(word)), F.lit("$"), before).alias("shared"), F.lit(True).alias("cut"),
                   (letter != F.right(before, F.lit(1))).alias("counts"))
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).select(
        "word", "n", F.inline(F.when(at < F.length("word"), F.array(whole, cut)).otherwise(F.array(whole))))
    return turned.withColumn("shared", F.when(F.length("shared") > _LONG, F.sha2("shared", 256)).otherwise(F.col("shared")))


def nearest_forms(words: DataFrame) -> DataFrame:
    """For each distinct (word, n): ``n_near``, how many words are one edit away, and the most frequent of them.

    An edit inserts, deletes or replaces one character.  ``near`` is that word
    and ``near_n`` its n; of equally frequent words it is the first in order of code points.
    """
    group = Window.partitionBy("shared")
    order = group.orderBy("me")
    rows = _rotations(words).withColumn("me", F.struct((-F.col("n")).alias("less"), "word"))
    met = rows.select(
        "word", "n",
        F.when(F.row_number().over(order) == 1, F.lead("me").over(order)).otherwise(F.first("me").over(order)).alias("best"),
        F.when(F.col("cut"), F.count_if("cut").over(group) - 1 + F.when(F.col("counts"), F.count_if(~F.col("cut")).over(group)).otherwise(0))
        .otherwise(F.count_if("counts").over(group)).alias("n_near"))
    return met.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``word_counts``.

    ``form`` is the word's most frequent neighbour, if that is ``ratio`` (at least 2) times as
    frequent as the word, else null, and ``root`` the last form reached from one
    to the next; a word without a form is its own root.  Null and empty texts have no
    words, repeated rows count again, other columns are ignored, and an empty table gives no row.
    """
    words = saved(word_counts(docs, text_col, least_length, least_count), "word-counts")
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = saved(nearest_forms(words).select("word", F.when(is_form, F.col("near")).alias("form"), "n", "n_near",
                                              F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    # each step is ``ratio`` times as frequent, and each pass doubles the steps taken
    most = forms.agg(F.max("form_n")).first()[0]
    steps = 1 + int(log(max(most / least_count, 1), ratio)) if most else 1
    for _ in range(ceil(log2(steps))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root").select("word", F.col("next").alias("root")), "word-roots")
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
