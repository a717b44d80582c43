"""Personal data in texts: fixed patterns seed a search for further identifiers by context.

The fixed patterns find e-mail and IP addresses, payment cards and phone numbers.  The words
next to these seeds become lexical patterns.  Patterns and the values seen beside them form a
graph: a pattern scores by the share of one kind among its values of known kind, ordinary numbers
included, a value by the patterns that it is seen with.  Values that high-confidence patterns point to join the
known ones, and the scoring repeats.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancebook.llm.components import saved

KINDS = ["email", "ip", "card", "phone"]
# Possessive repeats and the look-behinds keep the patterns linear on very long runs; the
# matches are those of the plain forms, read from left to right without overlap.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Candidates for discovery: words with a digit, and identifiers written in groups.
    "other": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+",
    "group": r"(?<![^\x20\x09-\x0D])(?:"
             r"[A-Z]{2}[0-9]{2}(?:\x20(?:[A-Z]{4}(?=\x20[A-Z0-9]{0,3}[0-9])|(?=[A-Z]*[0-9])[A-Z0-9]{4})(?![A-Za-z0-9])){2,7}+(?:\x20(?=[A-Z]*[0-9])[A-Z0-9]{1,3})?+"
             r"|\(?[0-9](?:(?:[/.-]|\x20/\x20|\)?[\x20/-]?\(?)[0-9])++)(?![A-Za-z0-9])",
}
#: Counts, years, amounts, times and dates: words that are no identifiers, whatever is next to them.
_ORDINARY = (r"^[^A-Za-z0-9]*(?:(?:1[5-9]|20)[0-9]{2}|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+[.,][0-9]{1,2}"
             r"|[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})[^A-Za-z0-9]*$")
_NEEDS = {"email": "@", "phone": "+"}


def _valid() -> Column:
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.split(value, r"\.")
    small = F.forall(octets, lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3)
                     & (F.lpad(F.ltrim(x, F.lit("0")), 3, "0") <= "255"))
    return (F.when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
            .when(F.col("kind") == "group", F.contains(value, F.lit(" ")) & (F.length(digits) >= 6)).otherwise(True))


def _kind() -> Column:
    """``number`` for ordinary numbers and words of fewer than four digits, else the pattern's kind."""
    few = F.length(F.regexp_replace("value", "[^0-9]", "")) < 4
    return F.when((F.col("kind") == "other") & (few | F.col("value").rlike(_ORDINARY)), "number").otherwise(F.col("kind"))


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: ``doc_id``, ``kind``, ``start``, ``end``, ``value`` and the words around it.

    Positions count code points from 0; ``end`` is exclusive.
    """
    found = docs.filter(F.col("text").rlike("[0-9@]"))
    for kind, pattern in _PATTERNS.items():
        hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        need = _NEEDS.get(kind)
        found = found.withColumn(kind, F.when(F.contains("text", F.lit(need)), hits) if need else hits)
    rows = []
    for kind, pattern in _PATTERNS.items():
        gaps = F.split("text", pattern, -1)
        rows.append(F.when(F.size(kind) > 0, _numbered(kind, gaps)).otherwise(F.array().cast(_HITS)))
    flat = found.select("doc_id", F.explode(F.concat(*rows)).alias("hit")).select("doc_id", "hit.*")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (flat.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .filter(_valid()).select("doc_id", _kind().alias("kind"), "start", "end", "value", "before", "after"))


_HITS = "array<struct<kind:string,i:int,gap:bigint,value:string,before:string,after:string>>"


def _numbered(kind: str, gaps: Column) -> Column:
    """Matches with the length of the gap before each and its neighbouring words."""
    hit = lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).cast("long").alias("gap"), x["value"].alias("value"),
        _last_word(x["gap"]).alias("before"), F.regexp_extract(x["next"], r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++)", 1).alias("after"))
    size = F.size(kind)
    zipped = F.arrays_zip(F.slice(gaps, F.lit(1), size).alias("gap"), F.col(kind).alias("value"),
                          F.slice(gaps, F.lit(2), size).alias("next"))
    return F.transform(zipped, hit).cast(_HITS)


def _last_word(text: Column) -> Column:
    """The last word, looked for in the whole text only where its end doesn't hold it whole."""
    near = F.regexp_extract(F.right(text, F.lit(40)), r"[\x20\x09-\x0D]([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$", 1)
    return F.when(near != "", near).otherwise(F.regexp_extract(text, r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$", 1))


def _seen_with(rows: DataFrame) -> DataFrame:
    """The graph's edges: which lexical pattern each value is seen with."""
    sides = F.array(F.when(F.col("before") != "", F.concat(F.lower("before"), F.lit(" _"))),
                    F.when(F.col("after") != "", F.concat(F.lit("_ "), F.lower("after"))))
    return rows.select("kind", "value", F.explode(sides).alias("pattern")).filter("pattern is not null").distinct()


def discovered(found: DataFrame, min_values: int = 10, confidence: float = 0.9) -> DataFrame:
    """Values outside the fixed patterns that context shows to be personal data: ``value``, ``kind``.

    A pattern counts for a kind once it is seen with ``min_values`` different known values of it
    and ``confidence`` of its values of known kind are of that kind.  Ordinary numbers are a kind
    of their own; values of unknown kind say nothing against a pattern.  The search goes on until a
    round finds nothing new; what was found stays found, so it ends.
    """
    edges = saved(_seen_with(found))
    is_unknown = F.col("kind").isin("other", "group")
    unknown = edges.filter(is_unknown).select("pattern", "value").distinct()
    known = edges.filter(~is_unknown).select("pattern", "value", "kind")
    new = known.select("value", "kind").limit(0)
    while True:
        of_kind = known.union(unknown.join(new, "value").select("pattern", "value", "kind"))
        good = (of_kind.filter("kind <> 'number'").groupBy("pattern", "kind").agg(F.count("*").alias("good"))
                .filter(F.col("good") >= min_values))
        total = of_kind.groupBy("pattern").agg(F.count_distinct("value").alias("values"))
        trusted = (good.join(total, "pattern").withColumn("score", F.col("good") / F.col("values"))
                   .filter(F.col("score") >= confidence))
        pointed = (unknown.join(trusted, "pattern").groupBy("value", "kind")
                   .agg((1 - F.exp(F.sum(F.log(1.0001 - F.col("score"))))).alias("score")))
        best = pointed.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
        more = saved(best.filter(F.col("best.score") >= confidence).select("value", F.col("best.kind").alias("kind")).join(new, "value", "left_anti"))
        if more.isEmpty():
            return new
        new = saved(new.union(more))


def _apart(spans: DataFrame, taken: DataFrame) -> DataFrame:
    """The spans that overlap none of ``taken``.

    A span overlaps one of them if, of those that start before its end, the furthest ends after its
    start.  One sorted pass over a document finds that, however many spans it has.
    """
    marks = spans.withColumns({"at": F.col("end"), "reach": F.lit(None).cast("long")}).unionByName(
        taken.select("doc_id", F.col("start").alias("at"), F.col("end").alias("reach")), allowMissingColumns=True)
    in_order = Window.partitionBy("doc_id").orderBy("at", F.col("reach").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marks.withColumn("furthest", F.max("reach").over(in_order))
            .filter(F.col("reach").isNull() & (F.coalesce("furthest", F.lit(0)) <= F.col("start"))).select(spans.columns))


def personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data: ``doc_id``, ``kind``, ``start``, ``end``, ``value``, ``base``.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.  ``base`` spans
    match a fixed pattern; the others were found by context and never overlap a base span.  Found by
    context are words of four digits or more and identifiers in groups, like ``0171 234 5678``.
    Null and empty texts and empty tables have no spans.
    """
    found = saved(matches(docs.select("doc_id", "text")))
    base = found.filter(F.col("kind").isin(KINDS))
    free = saved(_apart(found.filter(~F.col("kind").isin(KINDS)), base))
    # Parts of an identifier in groups are no values of their own, unless they are long enough to be one.
    groups = free.filter("kind = 'group'")
    long = (F.col("kind") == "other") & (F.length(F.regexp_replace("value", "[^0-9]", "")) >= 6)
    words = free.filter("kind <> 'group'")
    free = saved(groups.union(words.filter(long)).union(_apart(words.filter(~long), groups)))
    more = free.filter("kind <> 'number'").drop("kind").join(discovered(base.union(free)), "value")
    columns = ["doc_id", "kind", "start", "end", "value"]
    return base.select(*columns, F.lit(True).alias("base")).union(more.select(*columns, F.lit(False)))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, like ``[EMAIL]``.

    Overlapping spans are covered together; ``n_chars``, if there is such a column, is brought
    up to date.  Texts without personal data stay as they are.
    """
    listed = max(docs.columns, key=len) + "_"  # longer than any column's name, so it is a new one
    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = (personal_data(docs).withColumn("reach", F.coalesce(F.max("end").over(earlier), F.lit(0)))
             .filter(F.col("end") > F.col("reach"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "reach", "kind"))).alias(listed)))
    piece = lambda s: F.concat(
        F.substring("text", (s["reach"] + 1).cast("int"), F.greatest(s["start"] - s["reach"], F.lit(0)).cast("int")),
        F.when(s["start"] >= s["reach"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
    last = F.element_at(listed, -1)["end"]
    text = F.when(F.col(listed).isNull(), F.col("text")).otherwise(F.concat(
        F.array_join(F.transform(listed, piece), ""), F.substring("text", (last + 1).cast("int"), F.length("text"))))
    out = docs.join(spans, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(listed).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(docs.columns)


def listed_by_document(docs: DataFrame) -> DataFrame:
    """Per document the number of base spans of each kind, their digest, and all spans as text.

    ``spans`` lists ``kind:start:end`` by start, then kind in the order e-mail, ip, card, phone;
    ``base_sha256`` is the digest of the same list of base spans alone.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    item = F.struct("start", rank.alias("rank"), "end", F.concat_ws(":", "kind", "start", "end").alias("said"))
    joined = lambda items: F.array_join(F.transform(F.sort_array(items), lambda x: x["said"]), ",")
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    per_doc = personal_data(docs).groupBy("doc_id").agg(
        *counts, joined(F.collect_list(F.when(F.col("base"), item))).alias("base"), joined(F.collect_list(item)).alias("spans"))
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
