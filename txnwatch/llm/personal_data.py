"""Find and redact personal data with patterns and boosted trees, in DataFrame expressions only.

Strict rules find e-mail addresses, IP addresses, card numbers and phone numbers; their spans always
count.  Loose patterns propose further spans: disguised addresses, national phone numbers, cards with other
separators or beside other numbers.  Gradient-boosted trees judge each by its format and the text
around it, and those above a calibrated threshold are added.  The trees learn from the corpus: the
spans that the strict rules confirm are examples once their marks are removed or disguised, and dates,
versions, sums and ids are counterexamples.  A few written formats of both sorts are always among them.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.session import read_table

KINDS = ["email", "ip", "card", "phone"]
_LOCAL, _HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
# A match can only begin where a run of its first characters begins or where the last match ended, so
# each run is tried once.  Possessive loops need no stack, however long the text.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_HOST}]++(?:\.[{_HOST}]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT = r"(?:@| @ | ?[\[({](?i:at)[\])}] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[({](?:\.|(?i:dot))[\])}] ?| (?i:dot) )"
_CLEAR_DOT = r"(?: \. | ?[\[({](?:\.|(?i:dot))[\])}] ?| (?i:dot) )"
LOOSE = {
    # The word "at" alone is too common: a written dot must follow it.
    "email": rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]{{1,64}}+(?! (?i:at) [A-Za-z0-9-]{{1,63}}+\.){_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{2,63}}+){{1,4}}+",
    "ip": rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{_CLEAR_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ ._/-]{1,3}[0-9]{4}){3}|[0-9]{4}[ ._/-]{1,3}[0-9]{6}[ ._/-]{1,3}[0-9]{4,5})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.+/_-])(?:(?:00[0-9]{1,3}|[01])[ .-]?)?(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ ./-])[0-9]{3}[ .-][0-9]{4}"
             r"|(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,4}|[0-9]{9,12})(?![0-9A-Za-z_]|[./-][0-9])",
}
# What a text must contain for a pattern to be worth trying.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"@|[\[({](?i:at)[\])}]| (?i:at) [A-Za-z0-9-]++ ?[\[({]?(?i:dot)", "ip": rf"[0-9]{_CLEAR_DOT}[0-9]", "card": "[0-9]{4}",
               "phone": "[0-9]{2}"}
CONTEXT_WORDS = r"(?i)(?:tel|phone|call|fax|mobil|mail|contact|card|visa|account|whatsapp|sms|dial|ring)[a-z]*[^a-z]{0,3}(?:(?:me|us|at|on|is|under|number)[^a-z]{1,3}){0,2}$"
ID_WORDS = r"(?i)(?:^|[^a-z])(?:v|ver|version|release|build|isbn|issn|id|ids|order|invoice|ticket|serial|item|ref|reference|no|nr|section|pages?|part|sku|patent)[^a-z]{0,3}$"
# Dates with or without a time, years in a row and sums in thousands.
NUMBER_FORMS = (r"^(?:(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}[ ./-][0-9]{1,2}(?:[ .-].*)?|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)[0-9]{2}(?:[ .-].*)?"
                r"|(?:19|20)[0-9]{2}(?:[ ./-]+(?:19|20)[0-9]{2})+|[0-9]{1,3}(?:[ .][0-9]{3})*[ .]000)$")
CONTEXT = 24
SPANS = "array<struct<start:int,rank:int,end:int,hit:string,before:string,after:string>>"
BLOCK = 128
FEATURES = ["digits", "letters", "length", "groups", "has_parentheses", "has_dot", "after_word", "after_digit", "before_digit", "kind",
            "leading_zero", "after_id_word", "number_form"]


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _plausible(kind: str, hit: Column) -> Column:
    """Whether a loose match can be of its kind at all."""
    if kind == "ip":
        return _valid(kind, F.regexp_replace(hit, "[^0-9]+", "."))
    if kind == "phone":
        return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(7, 15)
    return _valid(kind, hit)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _running(values: Column, combine) -> Column:
    """What ``combine`` (sum or maximum, from 0) makes of all values before each one.

    An accumulator is copied at every step, so it never holds more than the results of one block.
    """
    zero = F.lit(0)
    follow = lambda items, first: F.slice(F.aggregate(items, F.array(first), lambda acc, v: F.concat(acc, F.array(combine(F.element_at(acc, -1), v)))),
                                          1, F.size(items))
    cut = lambda v: F.transform(F.sequence(zero, F.floor((F.size(v) - 1) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, F.lit(BLOCK)))
    in_blocks = lambda blocks: _let(follow(F.transform(blocks, lambda block: F.aggregate(block, zero, combine)), zero), lambda before: F.flatten(
        F.transform(blocks, lambda block, i: follow(block, F.get(before, i)))))
    return _let(values, lambda v: F.when(F.size(v) > 0, _let(cut(v), in_blocks)).otherwise(F.array().cast("array<int>")))


def _found(text: Column, kind: str, pattern: str, hint: str, accept) -> Column:
    """Spans ``(start, rank, end, hit, before, after)`` of all accepted matches, in code points."""
    rank = KINDS.index(kind)

    def spans(m: Column) -> Column:
        lengths = F.transform(m["hits"], lambda hit, i: F.length(F.get(m["gaps"], i)) + F.length(hit))

        def span(starts: Column, hit: Column, i: Column) -> Column:
            gap = F.get(m["gaps"], i)
            start = F.get(starts, i) + F.length(gap)
            return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(hit)).alias("end"), hit.alias("hit"),
                            F.right(gap, F.lit(CONTEXT)).alias("before"), F.left(F.get(m["gaps"], i + 1), F.lit(CONTEXT)).alias("after"))

        every = _let(_running(lengths, lambda a, b: a + b), lambda starts: F.transform(m["hits"], lambda hit, i: span(starts, hit, i)))
        return F.filter(every, lambda s: accept(s["hit"]))

    matches = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return F.when(text.rlike(hint), _let(matches, spans)).otherwise(F.array().cast(SPANS))


def strict_spans(text: Column) -> Column:
    """Spans that the strict rules find, per kind leftmost and without overlap, by start and kind."""
    return F.array_sort(F.concat(*(_found(text, kind, STRICT[kind], HINTS[kind], lambda hit, k=kind: _valid(k, hit)) for kind in KINDS)))


def proposed_spans(text: Column) -> Column:
    return F.concat(*(_found(text, kind, LOOSE[kind], LOOSE_HINTS[kind], lambda hit, k=kind: _plausible(k, hit)) for kind in KINDS))


def _features(span: Column) -> dict[str, Column]:
    hit, before, after = span["hit"], span["before"], span["after"]
    count = lambda characters: F.length(F.regexp_replace(hit, f"[^{characters}]", ""))
    values = [count("0-9"), count("A-Za-z"), F.length(hit), F.size(F.split(hit, "[^A-Za-z0-9]+")), hit.contains("("), hit.contains("."),
              before.rlike(CONTEXT_WORDS), before.rlike("[0-9][^A-Za-z]?$"), after.rlike("^[^A-Za-z]?[0-9]"), span["rank"],
              hit.rlike(r"^\(?0"), before.rlike(ID_WORDS), hit.rlike(NUMBER_FORMS)]
    return {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in zip(FEATURES, values, strict=True)}


def _tree(node, values: Column) -> Column:
    """One fitted tree as a nested condition."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction())
    split = node.split()
    return F.when(values[FEATURES[split.featureIndex()]] <= split.threshold(), _tree(node.leftChild(), values)).otherwise(
        _tree(node.rightChild(), values))


class SpanJudge:
    """Fitted trees and their threshold, usable inside any expression."""

    def __init__(self, model, threshold: float):
        self.model, self.threshold = model, threshold

    def score(self, values: Column) -> Column:
        terms = [F.lit(w) * _tree(tree._java_obj.rootNode(), values) for w, tree in zip(self.model.treeWeights, self.model.trees)]
        return 1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, terms)))

    def accepts(self, span: Column) -> Column:
        values = F.struct(*(value.alias(name) for name, value in _features(span).items()))
        return self.score(values) >= self.threshold


def _apart(strict: Column, proposed: Column) -> Column:
    """The proposed spans that overlap no strict one.

    In order of their starts, a span meets another if an earlier strict one ends after its start or a later one
    starts before its end.
    """
    far = F.lit(2**31 - 1)
    marked = lambda spans, is_strict: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(is_strict).alias("strict"), s.alias("span")))
    of_strict = lambda value: lambda s: F.when(s["strict"], value(s["span"])).otherwise(F.lit(0))
    ends = lambda spans: _running(F.transform(spans, of_strict(lambda s: s["end"])), _larger)
    starts = lambda spans: F.reverse(_running(F.reverse(F.transform(spans, of_strict(lambda s: far - s["start"]))), _larger))
    free = lambda spans, near: F.filter(spans, lambda s, i: ~s["strict"] & (F.get(near["ends"], i) <= s["start"]) & (
        far - F.get(near["starts"], i) >= s["span"]["end"]))
    found = _let(F.array_sort(F.concat(marked(strict, True), marked(proposed, False))), lambda spans: _let(
        F.struct(ends(spans).alias("ends"), starts(spans).alias("starts")), lambda near: F.transform(free(spans, near), lambda s: s["span"])))
    return F.when(F.size(proposed) > 0, found).otherwise(proposed)


def _disguised(span: Column) -> Column:
    """A confirmed span in the forms that the strict rules do not see, as an array of spans of its kind."""
    hit, digits = span["hit"], F.regexp_replace(span["hit"], "[^0-9]", "")
    name, host = F.substring_index(hit, "@", 1), F.substring_index(hit, "@", -1)
    national = F.regexp_replace(hit, r"^\+[0-9]{1,3}[ .-]*", "")
    bare = F.regexp_replace(national, "[^0-9]", "")
    spaced = lambda text, mark: F.regexp_replace(F.regexp_replace(text, "[()]", ""), "[ .-]+", mark)
    forms = {
        "email": [F.concat(name, F.lit(at), F.regexp_replace(host, r"\.", dot)) for at, dot in (
            (" [at] ", " [dot] "), ("(at)", "(dot)"), (" at ", " dot "), (" @ ", "."), ("[at]", "."))],
        "ip": [F.regexp_replace(hit, r"\.", dot) for dot in ("[.]", "(.)", " . ", "[dot]", " dot ")],
        "card": [digits, *(F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in (".", "/", "_", " - ", "  "))],
        "phone": [national, F.regexp_replace(hit, r"^\+", ""), F.regexp_replace(hit, r"^\+", "00"), *(spaced(national, mark) for mark in " -."),
                  F.concat(F.lit("0"), spaced(national, " "))],
    }
    # Without separators or area code only the words before it tell a phone number from any other.
    called = [bare, F.concat(F.lit("0"), bare), F.concat(F.substring(bare, -7, 3), F.lit("-"), F.right(bare, F.lit(4)))]
    made = lambda text, before: F.struct(span["rank"].alias("rank"), text.alias("hit"), before.alias("before"), span["after"].alias("after"))
    kinds = [F.when(span["rank"] == KINDS.index(kind), F.array(
        *(made(text, span["before"]) for text in texts), *(made(text, F.lit("phone ")) for text in called if kind == "phone")))
        for kind, texts in forms.items()]
    return F.coalesce(*kinds)


def _written_examples(seed: int = 5, each: int = 40) -> list[tuple[int, int, str, str, str]]:
    """``(label, rank, hit, before, after)``: confirmed spans and counterexamples in common formats, with random digits."""
    rng = random.Random(seed)
    fill = lambda form: "".join(str(rng.randrange(10)) if c == "#" else str(rng.randrange(1, 10)) if c == "%" else c for c in form)
    confirmed = [(0, "name.##@host%.example.com"), (0, "name@example.org"), (1, "%#.%#.1##.%"), (1, "10.%.%#.1##"), (2, "%###############"), (2, "%##############"),
                 *((3, form) for form in ("+1 (%##) %##-####", "+1 %##-%##-####", "+44 20 %### ####", "+49 30 %#######", "+49 1%# %######", "+33 % ## ## ## ##",
                                          "+34 6## ### ###", "+39 3## ### ####"))]
    counter = [("in ", form) for form in ("20##-0%-1%", "1%.0%.20##", "19##/1%/2%", "20##-0%-1% 1%", "0%/1%/20##", "19##-20##", "20## 20## 20##", "%## 000 000", "%#.%##.000",
                                          "%#########", "1%########", "%########", "%#-%####", "%##-%###", "%# %# %# %# %# %#", "%# %# %# %#")]
    counter += [(f"{word} ", form) for word in ("version", "build", "order", "id", "isbn", "no.") for form in (
        "%#.%##.####", "%#.%###.####.%#", "%##-%##-####", "%### ### ###", "978-%#-%####", "0%#-%####-##", "%##########", "0%########")]
    return [(1, rank, fill(form), "at ", " and") for rank, form in confirmed for _ in range(each)] + [
        (0, 3, fill(form), before, " and") for before, form in counter for _ in range(each)]


def train_judge(docs: DataFrame, *, false_alarms: float = 0.01, trees: int = 8, depth: int = 3) -> SpanJudge | None:
    """Fit the trees on the spans of all documents.

    The threshold lets pass the share ``false_alarms`` of the counterexamples in a fifth of the examples
    that is not trained on, or more where it would otherwise lose over 5 % of the disguised spans.
    None without documents.
    """
    if docs.isEmpty():
        return None
    found = docs.select(strict_spans(F.col("text")).alias("strict"), proposed_spans(F.col("text")).alias("proposed"))
    columns = [F.col("span")[c].alias(c) for c in ("rank", "hit", "before", "after")]
    confirmed = found.select(F.explode("strict").alias("span")).select(F.lit(1).alias("label"), *columns)
    clear = lambda s: (s["rank"] == 3) & (s["hit"].rlike(NUMBER_FORMS) | s["before"].rlike(ID_WORDS))
    counter = found.select(F.explode(_apart(F.col("strict"), F.filter("proposed", clear))).alias("span")).select(F.lit(0).alias("label"), *columns)
    written = docs.sparkSession.createDataFrame(_written_examples(), "label int, rank int, hit string, before string, after string")
    known = confirmed.union(counter).withColumn("written", F.lit(False)).union(written.withColumn("written", F.lit(True)))
    own = F.struct("rank", "hit", "before", "after")
    spans = known.select("label", "written", F.explode(F.when(F.col("label") == 1, _disguised(own)).otherwise(F.array(own))).alias("span"))
    rows = spans.select(F.col("label").cast("double").alias("label"), "written", (F.pmod(F.xxhash64("span"), F.lit(5)) == 0).alias("calibrate"),
                        F.struct(*(value.alias(name) for name, value in _features(F.col("span")).items())).alias("values")).select("*", "values.*")
    rows = rows.persist()
    try:
        # Both classes weigh the same, and so do the corpus and the written formats within each.
        weight = reduce(lambda rest, r: F.when((F.col("label") == r["label"]) & (F.col("written") == r["written"]), 1000.0 / r["count"]).otherwise(rest),
                        rows.groupBy("label", "written").count().collect(), F.lit(1.0))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("not calibrate").withColumn("weight", weight))
        judge = SpanJudge(GBTClassifier(maxIter=trees, maxDepth=depth, seed=5, weightCol="weight").fit(vectors), 0.5)
        score = judge.score(F.col("values"))
        cut = rows.where("calibrate").agg(F.percentile_approx(F.when(F.col("label") == 0, score), 1 - false_alarms).alias("counter"),
                                          F.percentile_approx(F.when(F.col("label") == 1, score), 0.05).alias("disguised")).first()
        judge.threshold = max(0.5, min(cut["counter"] + 1e-9, cut["disguised"] - 1e-9))
        return judge
    finally:
        rows.unpersist()


def all_spans(docs: DataFrame, judge: SpanJudge | None) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``strict`` spans and the ``added`` ones that the judge accepts."""
    found = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")).select(
        "row", strict_spans(F.col("text")).alias("strict"), proposed_spans(F.col("text")).alias("proposed"))
    added = F.array().cast(SPANS) if judge is None else F.filter(_apart(F.col("strict"), F.col("proposed")), judge.accepts)
    return found.select("row", "strict", added.alias("added"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, judge: SpanJudge | None) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; ``n_chars``, where present, follows the text.

    Of overlapping spans the first one names the replacement, which covers them all.  A null text stays null.
    """
    kinds = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text, spans = F.col("row.text"), F.array_sort(F.concat("strict", "added"))

    def replaced_in(found: Column, covered: Column) -> Column:
        piece = lambda s, at: F.when(s["start"] >= at, F.concat(F.substring(text, at + 1, s["start"] - at), F.get(kinds, s["rank"]))).otherwise("")
        last = F.array_max(F.transform(found, lambda s: s["end"]))
        return F.concat(F.array_join(F.transform(found, lambda s, i: piece(s, F.get(covered, i))), ""), F.substring(text, last + 1, F.length(text)))

    cleaned = _let(spans, lambda found: _let(_running(F.transform(found, lambda s: s["end"]), _larger), lambda covered: replaced_in(found, covered)))
    out = all_spans(docs, judge).select("row", F.when(F.size("strict") + F.size("added") > 0, cleaned).otherwise(text).alias("clean"))
    replaced = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*(replaced[c].alias(c) if c in replaced else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the strict spans per kind, their digest and the list of all spans, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = all_spans(docs, train_judge(docs))
    of_kind = lambda rank: F.filter("strict", lambda s: s["rank"] == rank)
    counts = [F.size(of_kind(i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return spans.select("row.doc_id", *counts, F.sha2(_listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("strict", "added"))).alias("spans"))


def redact_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return redact(docs, train_judge(docs))
