"""Grounding of generated text: every number written must be backed by the week's data.

Numbers are extracted with regular expressions, allowed values are every number of the weekly
report record, and the check is an equi-join on rounded keys: each allowed value is expanded into the
forms a writer may legitimately use (scaled to thousands or millions, rounded to 0-9 decimals, or to
tens, hundreds or thousands), so no per-pair comparison is ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.functions.numbers import number_contexts, number_matches, number_struct
from weekscope.storage import materialize

# Numbers are compared to a billionth, so further decimals can't tell two of them apart.
MAX_DECIMALS = 9
# Never steps back inside a string, so long texts don't exhaust the stack.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
SCALES = {"": 1, "%": 1, "k": 1000, "m": 1000000}
KEY_TYPE = "decimal(38,9)"
# Small counts in running text, such as "three actions" or "2 weeks", need no support.
EXEMPT = "decimals = 0 and suffix = '' and value <= 10"


def extract_numbers(replies: DataFrame, text_col: str = "reply_text", keys: tuple[str, ...] = ("reply_id",)) -> DataFrame:
    """One row per number written in each text, with its 1-based position, value, decimals, suffix and context."""
    found = replies.select(*keys, F.posexplode(number_contexts(F.col(text_col))).alias("pos0", "m"))
    number = found.select(*keys, (F.col("pos0") + 1).cast("int").alias("pos"), number_struct(F.col("m.match")).alias("n"), "m.context")
    return number.select(*keys, "pos", "n.*", "context")


def json_numbers(doc: Column) -> tuple[Column, Column]:
    """Numeric leaves and string values of a compact JSON document, as two arrays of text."""
    no_strings = F.regexp_replace(doc, _JSON_STRING, '""')
    leaves = F.regexp_extract_all(no_strings, F.lit(r"(?<=[:\[,])(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[,\]}])"), 1)
    # Every string token, keys included (a key keeps its trailing colon); then keys are dropped.
    tokens = F.regexp_extract_all(doc, F.lit(_JSON_STRING + r"(?:\s*:)?"), 0)
    values = F.filter(tokens, lambda t: ~t.endswith(":"))
    strings = F.transform(values, lambda t: F.regexp_replace(F.regexp_replace(t, r'^"|"$', ""), r'\\(["\\/])', "$1"))
    return leaves, strings


def allowed_numbers(payloads: DataFrame, doc_col: str = "payload_json") -> DataFrame:
    """Per week, every number a report record supports: numeric leaves and numbers inside its texts."""
    leaves, strings = json_numbers(F.col(doc_col))
    docs = payloads.select("week_start", leaves.alias("leaves"), strings.alias("strings"))
    from_leaves = docs.select("week_start", F.explode("leaves").alias("t")).select(
        "week_start", F.abs(F.col("t").cast("double")).alias("value"))
    texts = docs.select("week_start", F.explode("strings").alias("s"))
    from_texts = texts.select("week_start", F.explode(number_matches(F.col("s"))).alias("m")).select(
        "week_start", number_struct(F.col("m"))["value"].alias("value"))
    return from_leaves.unionByName(from_texts).filter(F.col("value").isNotNull()).distinct()


def allowed_keys(allowed: DataFrame) -> DataFrame:
    """Every written form an allowed value may take: (week, kind, scale, decimals, value) keys."""
    a = F.col("value").cast("decimal(38,12)")
    forms = [
        F.struct(F.lit("round").alias("kind"), F.lit(s).alias("scale"), F.lit(d).alias("digits"),
                 F.bround(a / F.lit(f), d).cast(KEY_TYPE).alias("key"))
        for s, f in (("", 1), ("k", 1000), ("m", 1000000)) for d in range(MAX_DECIMALS + 1)
    ] + [
        F.struct(F.lit("magnitude").alias("kind"), F.lit("").alias("scale"), F.lit(r).alias("digits"),
                 F.bround(a, -r).cast(KEY_TYPE).alias("key"))
        for r in (1, 2, 3)
    ]
    return allowed.select("week_start", F.inline(F.array(*forms))).distinct()


def number_keys(numbers: DataFrame, keys: list[str]) -> DataFrame:
    """The keys under which a written number may match an allowed value."""
    scale = F.when(F.col("suffix") == "k", F.lit("k")).when(F.col("suffix") == "m", F.lit("m")).otherwise(F.lit(""))
    rounded = F.struct(F.lit("round").alias("kind"), scale.alias("scale"),
                       F.least(F.col("decimals"), F.lit(MAX_DECIMALS)).alias("digits"), F.col("exact").alias("key"))
    whole = (F.col("decimals") == 0) & (F.col("suffix") == "") & (F.col("value") >= 100)
    magnitude = [
        F.when(whole & (F.col("exact") % F.lit(10 ** r) == 0),
               F.struct(F.lit("magnitude").alias("kind"), F.lit("").alias("scale"), F.lit(r).alias("digits"), F.col("exact").alias("key")))
        for r in (1, 2, 3)
    ]
    cands = F.filter(F.array(rounded, *magnitude), lambda c: c.isNotNull())
    return numbers.select(*keys, "week_start", "pos", F.inline(cands))


def ground_numbers(texts: DataFrame, numbers: DataFrame, allowed: DataFrame, keys: tuple[str, ...] = ("reply_id",)) -> DataFrame:
    """Per text: numbers checked, the invented ones (texts in order) and whether all are backed.

    ``texts`` holds one row per text key; ``numbers`` comes from :func:`extract_numbers` with the
    text's ``week_start`` attached. ``contexts`` holds the text around each invented number.
    Unsuffixed integers up to 10 are exempt ("three actions", "2 weeks").
    """
    keys = list(keys)
    checked = numbers.filter(~F.expr(EXEMPT))
    matched = number_keys(checked, keys).join(allowed_keys(allowed), ["week_start", "kind", "scale", "digits", "key"], "left_semi")
    invalid = checked.join(matched.select(*keys, "pos").distinct(), [*keys, "pos"], "left_anti")
    per_text = checked.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("numbers_checked"))
    bad = invalid.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", "text", "context"))).alias("bad"))
    all_texts = texts.select(*keys).distinct()
    none = F.array().cast("array<string>")
    return (
        all_texts.join(per_text, keys, "left").join(bad, keys, "left")
        .select(*keys,
                F.coalesce("numbers_checked", F.lit(0)).alias("numbers_checked"),
                F.coalesce(F.col("bad.text"), none).alias("invalid"), F.coalesce(F.col("bad.context"), none).alias("contexts"))
        .withColumn("passed", F.size("invalid") == 0)
    )


def text_fields(docs: DataFrame, doc_col: str, keys: tuple[str, ...] = ("reply_id",)) -> DataFrame:
    """Every text inside JSON objects, at any depth: ``keys``, its ``field`` (such as ``actions[1].evidence``) and ``text``.

    Each round opens one level of all documents at once, so there are as many rounds as the deepest document has levels.
    """
    level = docs.select(*keys, F.lit("").alias("field"), F.col(doc_col).alias("json"))
    found = None
    while True:
        opened = level.select(*keys, "field", F.try_parse_json("json").alias("value")).lateralJoin(level.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "item"))
        name = F.when(F.col("key").isNull(), F.concat("field", F.lit("["), F.col("pos").cast("string"), F.lit("]"))).otherwise(
            F.concat("field", F.when(F.col("field") == "", F.lit("")).otherwise(F.lit(".")), "key"))
        kind = F.regexp_extract(F.schema_of_variant("item"), "^[A-Z]+", 0)
        opened = materialize(opened.select(*keys, name.alias("field"), kind.alias("kind"), F.when(kind == "STRING", F.col("item").cast("string")).otherwise(F.to_json("item")).alias("json")))
        texts = opened.where("kind = 'STRING'").select(*keys, "field", F.col("json").alias("text"))
        found = texts if found is None else found.unionByName(texts)
        level = opened.where("kind in ('OBJECT', 'ARRAY')").select(*keys, "field", "json")
        if level.isEmpty():
            return found


def trace_numbers(briefs: DataFrame, allowed: DataFrame) -> DataFrame:
    """Each number in the texts of parsed briefs with its ``field``, and whether the week's data has it (``supported``).

    ``pos`` counts all numbers of a text; those that need no support, such as "3 actions", are left out.
    """
    keys = ["reply_id", "field"]
    texts = text_fields(briefs, "brief_json", ("reply_id", "week_start"))
    numbers = materialize(extract_numbers(texts, "text", ("reply_id", "week_start", "field")).where(~F.expr(EXEMPT)))
    matched = number_keys(numbers, keys).join(allowed_keys(allowed), ["week_start", "kind", "scale", "digits", "key"], "left_semi").select(*keys, "pos", F.lit(True).alias("found")).distinct()
    return numbers.join(matched, [*keys, "pos"], "left").select(*keys, "pos", "text", "value", "context", F.coalesce("found", F.lit(False)).alias("supported"))
