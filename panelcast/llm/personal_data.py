"""Personal data in texts: patterns, checks, and boosted trees for what the patterns leave open.

Strict patterns with their checks find e-mail addresses, IP addresses, card and
phone numbers. Loose patterns propose further runs of digits, overlapping or not, as a
card number may stand beside other digits; boosted trees judge them by format and context. The trees are fitted to
numbers found by the strict patterns and to altered copies of these, and the
threshold is set on examples that the fit has not seen. A fitted model is a plain
column expression, so a text is scanned in one pass, without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which spans that start together are listed. An unfinished start is never tried again inside
#: its own run, so long runs take linear time; \G lets a match follow another directly.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number of 12 to 19 digits from the start of any group of digits to the end of any, one pattern for each length.
#: A match takes only the first digit and looks ahead for the rest, so numbers may overlap.
NUMBER = [rf"(?<![0-9])(?=([0-9](?:[\x20-]?[0-9]){{{more}}})(?![0-9]))[0-9]" for more in range(11, 19)]
DIAL = r"(?<![0-9+])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])"
KINDS = [*STRICT, "number", "dial"]
_NEEDS = {"email": "@", "phone": "+"}
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Lists and texts that grow match by match are gathered in parts of this size, so that each match copies only a part.
PART = 256
PRECISION = 0.99


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check that card numbers have."""
    each = F.transform(F.split(F.reverse(_digits(value)), ""), lambda x, i: F.coalesce(x.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)(\.0*(25[0-5]|2[0-4]\d|1?\d?\d)){3}$"),
        "card": count.between(12, 19) & _luhn(value),
        "phone": count.between(9, 15),
    }[kind]


def _matches(text: Column, kind: str, pattern: str, ahead: bool = False) -> Column:
    """All matches of a pattern with their places: the text between them gives the offsets.

    With `ahead`, a match takes one character, and the value is the pattern's group.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    both = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(int(ahead))), lambda skip, value: F.struct(skip.alias("skip"), value.alias("value")))

    none = F.array().cast(_SPAN)

    def add(state, x):
        start = state["at"] + x["skip"]
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        full = F.size(state["part"]) >= PART
        return F.struct((start + 1 if ahead else end).alias("at"), F.when(full, F.concat(state["done"], F.array(state["part"]))).otherwise(state["done"]).alias("done"),
                        F.concat(F.when(full, none).otherwise(state["part"]), F.when(x["value"].isNotNull(), F.array(span)).otherwise(none)).alias("part"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("done"), none.alias("part"))
    found = F.aggregate(both, start, add, lambda state: F.concat(F.flatten(state["done"]), state["part"]))
    there = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
    return F.when(there, found).otherwise(none)


def strict_spans(text: Column) -> Column:
    """The matches of the strict patterns that pass their checks."""
    checked = lambda kind: lambda x: _valid(kind, x["value"])
    return F.concat(*(F.filter(_matches(text, kind, pattern), checked(kind)) for kind, pattern in STRICT.items()))


def loose_spans(text: Column) -> Column:
    """Runs of digits that may be card or phone numbers. One in groups must pass the check of card numbers, as a long run has many."""
    numbers = F.filter(F.concat(*(_matches(text, "number", x, ahead=True) for x in NUMBER)), lambda x: ~x["value"].rlike("[^0-9]") | _luhn(x["value"]))
    long = text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")
    return F.concat(F.when(long, numbers).otherwise(F.array().cast(_SPAN)), _matches(text, "dial", DIAL))


def _features(value: Column, before: Column) -> list[Column]:
    """Format of a number, and the character before it."""
    return [F.length(_digits(value)), F.length(value) - F.length(_digits(value)), _luhn(value).cast("int"),
            before.rlike(r"[\p{L}_]").cast("int"), before.rlike(r"[.,/=#-]").cast("int"), value.contains("(").cast("int")]


def _tree(node, features: list[Column]) -> Column:
    """A fitted tree as an expression."""
    if not node.numDescendants():
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(features[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), features))
            .otherwise(_tree(node.rightChild(), features)))


def fit_judge(documents: DataFrame) -> Callable[[Column, Column], Column] | None:
    """Learn to tell real numbers from similar ones; None if the texts hold too few examples.

    All strict matches are learnt from. They have few formats, so the trees get each format once, weighted by its count.
    """
    text = F.col("text")
    found = F.filter(strict_spans(text), lambda x: x["kind"].isin(KINDS.index("card"), KINDS.index("phone")))
    real = (documents.where(text.rlike("[0-9]")).select("text", F.explode(found).alias("x"))
            .select(F.regexp_replace("x.value", r"^\+[0-9]+ ", "").alias("value"), F.substring("text", F.col("x.start"), F.lit(1)).alias("before"),
                    (F.col("x.kind") == KINDS.index("card")).alias("card")))
    last = F.right("value", F.lit(1)).cast("int")
    wrong = F.concat(F.expr("left(value, length(value) - 1)"), ((last + 1 + F.pmod(F.hash("value"), F.lit(8))) % 10).cast("string"))
    # Another last digit makes a card number fail its check. A phone number has none, so only its format can be wrong: its marks are taken out.
    altered = F.when(~F.col("card") & F.col("value").rlike("[^0-9]"), _digits(F.col("value"))).otherwise(wrong)
    rows = real.select("value", "before", F.lit(1.0).alias("label")).union(real.select(altered, F.lit("-"), F.lit(0.0)))
    rows = rows.union(real.select(altered, "before", F.lit(0.0)))
    formats = [x.cast("double").alias(f"f{i}") for i, x in enumerate(_features(F.col("value"), F.col("before")))]
    names = [f"f{i}" for i in range(len(formats))]
    rows = (rows.select((F.pmod(F.xxhash64("value"), F.lit(4)) == 0).alias("unseen"), "label", *formats)
            .groupBy("unseen", "label", *names).agg(F.count("*").cast("double").alias("n"))
            .withColumn("features", array_to_vector(F.array(*names))).orderBy("unseen", "label", *names).coalesce(1).persist())
    sizes = {(r.unseen, r.label): r.n for r in rows.groupBy("unseen", "label").agg(F.sum("n").alias("n")).collect()}
    if min(sizes.get((u, y), 0) for u in (True, False) for y in (0.0, 1.0)) < 2:
        rows.unpersist()
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="n").fit(rows.where("not unseen"))
    trees = list(zip(model.treeWeights, (t._call_java("rootNode") for t in model.trees)))

    def score(features: list[Column]) -> Column:
        return sum((w * _tree(root, features) for w, root in trees), F.lit(0.0))

    steps = (rows.where("unseen").groupBy(F.round(score([F.col(x) for x in names]), 2).alias("score"))
             .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).orderBy(F.desc("score")).collect())
    rows.unpersist()
    threshold, right, total = None, 0.0, 0
    for step in steps:
        right, total = right + step.right, total + step["all"]
        if right >= PRECISION * total:
            threshold = step.score
    return None if threshold is None else lambda value, before: score(_features(value, before)) >= threshold - 0.005


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add `found` to the documents: the spans (start, kind, end, value) of personal data, in order.

    Strict spans all stay. A loose one is added if the trees accept it, it overlaps
    no strict one and lies in no other accepted one. Offsets are code points. A null text has none.
    """
    judge = fit_judge(documents.select("text"))
    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumn("found", strict_spans(text))
    if judge:
        free = lambda x: ~F.exists("found", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        accepted = F.filter(loose_spans(text), lambda x: free(x) & judge(x["value"], F.substring(text, x["start"], F.lit(1))))
        rows = rows.withColumn("_more", accepted)
        size = lambda x: F.struct(x["end"] - x["start"], -x["kind"])
        inside = lambda x: F.exists("_more", lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"]) & (size(y) > size(x)))
        rows = rows.withColumn("found", F.when(F.size("_more") > 0, F.concat("found", F.filter("_more", lambda x: ~inside(x)))).otherwise(F.col("found"))).drop("_more")
    return rows.withColumn("found", F.array_sort("found"))


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """Count and list the personal data of each text.

    Returns doc_id, n_email, n_ip, n_card, n_phone, n_loose, base_sha256 (digest of the
    strict spans as kind:start:end, joined by commas) and spans (all, written
    the same way), one row for each input row.
    """
    name = F.array(*map(F.lit, KINDS))
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")
    strict = F.filter("found", lambda x: x["kind"] < len(STRICT))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_personal_data(documents.select("doc_id", "text")).select(
        "doc_id", *map(count, STRICT), (F.size("found") - F.size(strict)).cast("long").alias("n_loose"),
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """Replace personal data in `text` by its kind in brackets; overlapping spans become one. Other columns stay."""
    name = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(state, x):
        new = x["start"] >= state["at"]
        piece = F.concat(F.substring("text", state["at"] + 1, x["start"] - state["at"]), F.get(name, x["kind"]))
        full = F.length(state["part"]) >= 16 * PART
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(full, F.concat(state["done"], F.array(state["part"]))).otherwise(state["done"]).alias("done"),
                        F.concat(F.when(full, "").otherwise(state["part"]), F.when(new, piece).otherwise("")).alias("part"))

    clean = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"), F.lit("").alias("part")), step,
                        lambda s: F.concat(F.array_join(s["done"], ""), s["part"], F.substring("text", s["at"] + 1, F.length("text"))))
    return find_personal_data(documents).withColumn("text", F.when(F.size("found") > 0, clean).otherwise(F.col("text"))).drop("found")
