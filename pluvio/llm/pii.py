r"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and international phone numbers
have formats that decide by themselves.  Other personal numbers and spelled-out
addresses do not, so generators propose every span that might be one, and trees
trained on a labelled table judge its format and the words around it.  So do card
numbers with other digits beside them, which make no valid number together.  A span
counts where its score reaches a threshold calibrated on rows held out of the
fit; of overlapping spans the best-scored one stays.  All of it is DataFrame
expressions: a text's spans need no shuffle.

The patterns use possessive quantifiers and start only where a run of their
characters starts or the last match ended.  They match what the plain patterns
match, in time proportional to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.trees import Rule, as_column, rules

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,11}(?![0-9A-Za-z])"
SPELLED = (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+"
           r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,8}+")
# How card numbers are written: undivided, in fours, or as 4, 6 and 4 or 5 digits.
CARD_FORM = r"^(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{1,4}(?:[ -][0-9]{3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$"
_CONTEXT = 40
_CHUNK = 256
# Words near a number that say it belongs to a person, or counts something else.
PERSONAL = ("phone", "tel", "telefon", "téléphone", "teléfono", "call", "mobile", "handy", "fax", "ssn", "social security",
            "passport", "licence no", "account", "iban", "konto", "cuenta", "compte", "contact", "reach me", "whatsapp")
IMPERSONAL = ("order", "invoice", "isbn", "version", "page", "item", "price", "total", "ticket", "build", "part", "model",
              "issue", "date", "rev", "lot", "id", "serial")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _checksum(match: Column) -> Column:
    """Last digit of the Luhn sum; 0 for a valid number."""
    digits = F.reverse(_digits(match))
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda sum_, at: sum_ + F.when(
        at % 2 == 0, (2 * F.substring(digits, at, F.lit(1)).cast("int")) - F.when(F.substring(digits, at, F.lit(1)) > "4", 9).otherwise(0)
    ).otherwise(F.substring(digits, at, F.lit(1)).cast("int")))
    return total % 10


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(13, 19), _checksum(match) == 0).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _cut(text: Column, pattern: str) -> Column:
    """The text as an array of (gap, match): what stands before each match, and the match; null after the last."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _located(text: Column, pattern: str, holds: str = "") -> Column:
    """Array of (start, end, match, before) in code points; only texts matching ``holds`` are searched.

    Places are counted within chunks of matches first, as an array that grows by
    one match at a time is copied each time.
    """
    kind = "array<struct<start:int,end:int,match:string,before:string>>"
    none = F.array().cast(kind)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"),
                        F.right(part["gap"], F.lit(_CONTEXT)).alias("before"))
        return F.when(part["match"].isNull(), done).otherwise(F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans")))

    def join(done: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"),
                                                               s["match"].alias("match"), s["before"].alias("before")))
        return F.struct((done["at"] + chunk["at"]).alias("at"), F.array_append(done["chunks"], moved).alias("chunks"))

    def spans(parts: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(_CHUNK)), lambda first: F.aggregate(
            F.slice(parts, first, F.lit(_CHUNK)), F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
        return F.flatten(F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("chunks")), join,
                                     lambda done: done["chunks"]))

    return F.when(text.rlike(holds), _with(_cut(text, pattern), spans)).otherwise(none)


def _runs(place: Column, least: int, most: int, from_start: bool) -> Column:
    """Every run of whole digit groups in a located match that has ``least`` to ``most`` digits, located like it."""
    def run(first: Column, last: Column) -> Column:
        context = F.least(first["start"], F.lit(_CONTEXT))
        return F.struct((place["start"] + first["start"]).alias("start"), (place["start"] + last["end"]).alias("end"),
                        F.substring(place["match"], first["start"] + 1, last["end"] - first["start"]).alias("match"),
                        F.right(F.concat(place["before"], F.substring(place["match"], first["start"] - context + 1, context)), F.lit(_CONTEXT)).alias("before"))

    def all_runs(groups: Column) -> Column:
        firsts = F.slice(groups, 1, 1) if from_start else groups
        return F.filter(F.flatten(F.transform(firsts, lambda first, i: F.transform(F.slice(groups, i + 1, F.lit(most)), lambda last: run(first, last)))),
                        lambda r: F.length(_digits(r["match"])).between(least, most))

    return _with(_located(place["match"], r"\(?[0-9]+"), all_runs)


def _features(match: Column, before: Column) -> list[Column]:
    near, digits = F.lower(before), _digits(match)
    return [x.cast("double") for x in (
        F.length(digits), F.length(match), F.size(F.split(match, "[^0-9]+")), match.rlike("[()]"), match.rlike("-"),
        match.rlike("/"), match.rlike(r"\."), match.rlike("(?i)[(\\[]at[)\\]]"), match.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        near.rlike(r"\b(?:" + "|".join(PERSONAL) + r")\b[^\n]{0,20}$"),
        near.rlike(r"(?:\b(?:" + "|".join(IMPERSONAL) + r")\b[^\n]{0,20}|[#$€£])$"), _valid("card", match), match.rlike(CARD_FORM))]


def labelled_candidates(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Candidates (match, before, label) written by rule, with invented numbers.

    Personal: phone and identity formats after a word that names them, phone
    formats with an area code in brackets, spelled-out addresses, and after any
    word card numbers with a right check digit.  Not personal: bare numbers,
    dates, any other number after a word that says it counts something else, and
    as many digits as a card has with a wrong check digit or in odd groups.
    """
    words = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    part = lambda size, salt: F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10 ** size)).cast("string"), size, "0")
    a, b, c = part(3, "a"), part(3, "b"), part(4, "c")
    drawn = F.concat(part(8, "g"), part(7, "h"))
    card = F.concat(drawn, F.when(F.col("id") % 2 == 0, (10 - _checksum(F.concat(drawn, F.lit("0")))) % 10).otherwise(part(1, "i")).cast("string"))
    shapes = F.array(F.concat(F.lit("("), a, F.lit(") "), b, F.lit("-"), c), F.concat_ws("-", a, b, c), F.concat_ws(" ", a, b, c),
                     F.concat_ws("-", a, part(2, "d"), c), F.concat(a, b, c), F.concat_ws("/", part(2, "e"), part(2, "f"), c),
                     F.concat_ws(".", a, b, c), F.concat(F.lit("kim."), a, F.lit(" (at) mail (dot) example")),
                     card, F.regexp_replace(card, "([0-9]{4})(?=[0-9])", "$1 "), F.regexp_replace(card, "^([0-9]{2})([0-9]{4})([0-9]{4})", "$1 $2 $3 "))
    shape = F.pmod(F.xxhash64("id", F.lit("shape")), F.lit(11)).cast("int")
    context = F.pmod(F.xxhash64("id", F.lit("context")), F.lit(3))
    before = F.when(context == 0, words(PERSONAL, "p")).when(context == 1, words(IMPERSONAL, "i")).otherwise(words(("and", "the", "of", "see"), "n"))
    personal = F.when(shape > 7, (shape < 10) & (_checksum(card) == 0)).otherwise(
        (shape == 7) | ((context == 0) & (shape != 5)) | ((context == 2) & (shape == 0)))
    return spark.range(rows).select("id", F.get(shapes, shape).alias("match"), F.concat(before, F.lit(" ")).alias("before"),
                                    personal.cast("int").alias("label"))


@dataclass(frozen=True)
class Judge:
    """Boosted trees with their weights, and the score from which a candidate counts."""

    trees: list[tuple[float, Rule]]
    threshold: float

    def score(self, match: Column, before: Column) -> Column:
        def probability(features: Column) -> Column:
            margin = sum((weight * as_column(rule, features) for weight, rule in self.trees), F.lit(0.0))
            return 1 / (1 + F.exp(-2 * margin))

        # as an element, so that each feature is computed once and not at each test of a tree
        return F.element_at(F.transform(F.array(F.array(*_features(match, before))), probability), 1)

    def accepts(self, match: Column, before: Column) -> Column:
        return self.score(match, before) >= self.threshold


def fit_judge(labelled: DataFrame, precision: float = 0.98, seed: int = 11) -> Judge:
    """Fit on two thirds of the rows (match, before, label); calibrate the threshold on the rest.

    The threshold is the lowest of 0.5, 0.55 ... 0.95 whose accepted held-out rows
    are personal in at least ``precision`` of cases; 1 if there is none.
    """
    features = _features(F.col("match"), F.col("before"))
    names = [f"f{i}" for i in range(len(features))]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(labelled.select(
        F.col("label").cast("double").alias("label"), (F.pmod(F.xxhash64("match", "before"), F.lit(3)) == 0).alias("held"),
        *[f.alias(n) for f, n in zip(features, names, strict=True)])).select("label", "held", "features").cache()
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=seed, checkpointInterval=-1).fit(table.where("not held"))
    scored = model.transform(table.where("held")).select("label", vector_to_array("probability")[1].alias("score"))
    steps = [i / 20 for i in range(10, 20)]
    right = scored.agg(*[F.avg(F.when(F.col("score") >= s, F.col("label"))) for s in steps]).first()
    table.unpersist()
    threshold = next((s for s, share in zip(steps, right, strict=True) if share is not None and share >= precision), 1.0)
    return Judge(list(zip(model.treeWeights, rules(model.toDebugString), strict=True)), threshold)


# Kind, pattern, and what a text must hold for the pattern to be tried.
_FORMATS = {"email": (EMAIL, "@"), "ip": (IP, "[0-9]"), "card": (CARD, "[0-9]"), "phone": (PHONE, r"\+[0-9]")}
# Phone numbers go before what can stand inside their pattern.
_IN_TURN = ("email", "phone", "card", "ip")
# Kind, pattern, what a text must hold, and the runs of digit groups to propose in a match: least and most digits,
# and whether only those at its start; None: the match itself.
_CANDIDATES = (("card", CARD, "[0-9](?:[ -]?[0-9]){13}", (13, 19, False)), ("number", NUMBER, "[0-9]", (7, 12, True)),
               ("address", SPELLED, r"[(\[]at[)\]]", None))
_SPANS = "array<struct<rank:int,loss:double,size:int,start:int,end:int>>"


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _chosen(judge: Judge, rank: int, place: Column) -> Column:
    """The spans that the trees accept in one match of a candidate's pattern, without overlap.

    Of overlapping cards the best-scored stays, then the longest and the leftmost; of a number the longest.
    """
    kind, _, _, runs = _CANDIDATES[rank]
    scored = F.transform(_runs(place, *runs) if runs else F.array(place), lambda s: F.struct(
        F.lit(rank).alias("rank"), (-judge.score(s["match"], s["before"])).alias("loss"), (s["start"] - s["end"]).alias("size"),
        s["start"].alias("start"), s["end"].alias("end")))
    accepted = F.filter(scored, lambda s: s["loss"] <= -judge.threshold)
    if kind == "card":  # a valid match is a fixed format
        accepted = F.when(_valid(kind, place["match"]), F.array().cast(_SPANS)).otherwise(accepted)
    else:
        accepted = F.transform(accepted, lambda s: F.struct(s["rank"].alias("rank"), F.lit(0.0).alias("loss"), *[s[c].alias(c) for c in ("size", "start", "end")]))
    return F.aggregate(F.array_sort(accepted), F.array().cast(_SPANS), lambda kept, new: F.when(
        F.exists(kept, lambda old: _overlap(old, new)), kept).otherwise(F.array_append(kept, new)))


def _apart(spans: Column) -> Column:
    """Of spans (start, end, rank) those of rank 0 or more that overlap none of a lower rank, in order.

    Spans of one rank don't overlap, and none holds more than two others, so comparing neighbours is enough.
    """
    return _with(F.array_sort(spans), lambda ordered: F.filter(ordered, lambda new, i: (new["rank"] >= 0) & ~F.exists(
        F.slice(ordered, F.greatest(i - 3, F.lit(1)), F.lit(9)), lambda old: (old["rank"] < new["rank"]) & _overlap(old, new))))


def find_personal_data(docs: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``base`` and ``added``: arrays of (kind, start, end), in code points, end exclusive.

    ``base`` holds the fixed formats by kind and start.  ``added`` holds the accepted
    candidates in what these leave of the text; where kinds overlap, cards go before
    numbers and these before addresses.  A null text counts as empty; other
    columns are ignored; repeated rows and null ids stay; an empty table gives no row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def spans(kind: str, pattern: str, holds: str) -> Column:
        found = F.filter(_located(text, pattern, holds), lambda s: _valid(kind, s["match"]))
        return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    rows = docs.select(F.col(id_col), F.concat(*[spans(kind, *how) for kind, how in _FORMATS.items()]).alias("base"), text.alias("_rest"))
    for kind in _IN_TURN:  # blotted out with as many characters, so that places stay
        rows = rows.withColumn("_rest", _replaced(F.col("_rest"), *_FORMATS[kind], lambda match, _, kind=kind: F.when(
            _valid(kind, match), F.repeat(F.lit("\x01"), F.length(match))).otherwise(match)))
    found = [F.flatten(F.transform(_located(F.col("_rest"), pattern, holds), partial(_chosen, judge, rank)))
             for rank, (_, pattern, holds, _) in enumerate(_CANDIDATES)]
    place = lambda s, rank: F.struct(s["start"].alias("start"), s["end"].alias("end"), rank.alias("rank"))
    kinds = F.array(*[F.lit(kind) for kind, *_ in _CANDIDATES])
    fixed = F.transform("base", lambda s: place(s, F.lit(-1)))
    more = F.transform("_more", lambda s: place(s, s["rank"]))
    free = F.when(F.size("_more") > 0, _apart(F.concat(fixed, more))).otherwise(more)
    return rows.select(id_col, "base", F.concat(*found).alias("_more")).select(id_col, "base", F.transform(free, lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))


def _replaced(text: Column, pattern: str, holds: str, replace: Callable[[Column, Column], Column]) -> Column:
    """The text with ``replace(match, gap before it)`` for each match."""
    def part(p: Column) -> Column:
        return F.concat(p["gap"], F.when(p["match"].isNull(), "").otherwise(replace(p["match"], p["gap"])))

    return F.when(text.rlike(holds), F.array_join(F.transform(_cut(text, pattern), part), "")).otherwise(text)


def _without_best(judge: Judge, rank: int, match: Column, gap: Column) -> Column:
    """A match of a candidate's pattern with the best accepted spans in it replaced."""
    place = F.struct(F.lit(0).alias("start"), F.length(match).alias("end"), match.alias("match"), F.right(gap, F.lit(_CONTEXT)).alias("before"))
    found = F.array_sort(F.transform(_chosen(judge, rank, place), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda done, s: F.struct(s["end"].alias("at"), F.concat(
        done["text"], F.substring(match, done["at"] + 1, s["start"] - done["at"]), F.lit(f"[{_CANDIDATES[rank][0].upper()}]")).alias("text")),
        lambda done: F.concat(done["text"], F.substring(match, done["at"] + 1, F.length(match))))


def redact(docs: DataFrame, judge: Judge, text_col: str = "text") -> DataFrame:
    """The rows with each span in ``text_col`` replaced by its kind, such as [EMAIL]; null stays null.

    Kinds are replaced one after another, so what is already replaced is not
    searched again.  All other columns stay as they are.
    """
    for kind in _IN_TURN:
        docs = docs.withColumn(text_col, _replaced(F.col(text_col), *_FORMATS[kind], lambda match, _, kind=kind: F.when(
            _valid(kind, match), f"[{kind.upper()}]").otherwise(match)))
    for rank, (_, pattern, holds, _) in enumerate(_CANDIDATES):
        docs = docs.withColumn(text_col, _replaced(F.col(text_col), pattern, holds, partial(_without_best, judge, rank)))
    return docs
