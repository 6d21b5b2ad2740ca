"""Stored text-model replies: parsing, repair of formatting slips and the brief contract.

Replies are parsed with Spark's JSON functions. Types are read from a VARIANT; values whose order
matters (objects joined into text) are read through ``from_json`` as ordered maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.config import (
    BRIEF_LIST_LIMITS, BRIEF_OWNERS, BRIEF_PRIORITIES, BRIEF_SEVERITIES, OWNER_KEYWORDS, PRIORITY_SYNONYMS,
    SEVERITY_SYNONYMS,
)

EMPTY_MARKERS = {"__EMPTY__": "empty", "__EMPTY_OUT_OF_TOKENS__": "out_of_tokens"}
TEXT_LISTS = ["executive_summary", "likely_drivers", "risks", "data_caveats"]
CHANGE_FIELDS = ["title", "detail", "severity"]
ACTION_FIELDS = ["action", "why", "owner", "priority", "evidence"]
BRIEF_FIELDS = ["headline", "executive_summary", "what_changed", "likely_drivers", "risks", "actions", "data_caveats"]


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unique_replies(replies: DataFrame) -> DataFrame:
    """Stored replies with copies removed (rows sharing a reply id are identical)."""
    return replies.dropDuplicates(["reply_id"])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Each reply's JSON object: markers rejected, reasoning blocks and code fences stripped, wrapper unwrapped.

    Returns ``reply_id, ok, error, brief_json`` plus ``brief_text``, the object's text with its key
    order kept, for the repair step.
    """
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # a repeated key keeps its last value
    text = F.col("reply_text")
    answer = _trim_ws(F.regexp_replace(text, r"(?s)<think>.*?</think>", ""))
    for fence in (r"(?m)^```json", r"(?m)^```", r"(?m)```$"):
        answer = F.regexp_replace(answer, fence, "")
    first, last = F.instr(answer, "{"), F.length(answer) - F.instr(F.reverse(answer), "}") + 1
    between = F.when((first > 0) & F.contains(answer, F.lit("}")) & (last > first), F.substr(answer, first, last - first + 1))
    parsed = unique_replies(replies).select("*", F.coalesce(between, F.lit("")).alias("_cand"))
    # The parser ignores what follows the first value, so the text must be the only element of a list.
    elements = F.try_parse_json(F.concat(F.lit("["), F.col("_cand"), F.lit("]"))).try_cast("array<variant>")
    valid = F.coalesce(F.size(elements) == 1, F.lit(False))
    marker = F.coalesce(*[F.when(text == F.lit(k), F.lit(v)) for k, v in EMPTY_MARKERS.items()])
    error = (
        F.when(marker.isNotNull(), marker)
        .when(F.col("_cand") == "", F.lit("no_json"))
        .when(~valid, F.lit("bad_json"))
    )
    keys = F.json_object_keys("_cand")
    # As text, so that the order of keys is kept; a repeated wrapper key counts with its last value.
    only_value = F.element_at(F.map_values(F.from_json("_cand", "map<string,string>")), -1)
    inner = F.get(F.map_values(F.try_parse_json("_cand").try_cast("map<string,variant>")), 0)
    unwrap = (F.size(F.array_distinct(keys)) == 1) & F.coalesce(F.startswith(F.schema_of_variant(inner), F.lit("OBJECT")), F.lit(False))
    brief_text = F.when(error.isNull(), F.when(unwrap, only_value).otherwise(F.col("_cand")))
    return parsed.select(
        "*", error.alias("error"), brief_text.alias("brief_text"),
    ).select(
        *[c for c in replies.columns],
        F.col("error").isNull().alias("ok"), "error",
        F.to_json(F.try_parse_json("brief_text")).alias("brief_json"), "brief_text",
    )


def _kind(v: Column, field: str) -> Column:
    """JSON type of a top-level field: STRING, ARRAY, OBJECT, number names, BOOLEAN, NULL or missing (NULL)."""
    sub = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(sub.isNotNull(), F.regexp_extract(F.schema_of_variant(sub), r"^([A-Z]+)", 1))


def _item_text(item: Column) -> Column:
    """A list item as text: an object becomes its values joined by spaces, in written order."""
    as_map = F.from_json(item, "map<string,string>")
    is_object = F.startswith(_trim_ws(item), F.lit("{")) & as_map.isNotNull()
    return F.when(is_object, F.array_join(F.map_values(as_map), " ", "None")).otherwise(F.coalesce(item, F.lit("None")))


def _lookup(mapping: dict, c: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return F.coalesce(expr, c)


def _owner(owner: Column) -> Column:
    low = F.lower(owner)
    keyword = None
    for k, o in OWNER_KEYWORDS:
        keyword = F.when(F.contains(low, F.lit(k)), F.lit(o)) if keyword is None else keyword.when(F.contains(low, F.lit(k)), F.lit(o))
    return F.when(owner.isin(BRIEF_OWNERS), owner).otherwise(F.coalesce(keyword, owner))


def normalise_briefs(parsed: DataFrame) -> DataFrame:
    """Repairs formatting slips of parsed briefs; numbers are never touched.

    Text lists may arrive as one string or hold objects; every list is cut to its limit; owners are
    matched by keyword; severity and priority synonyms are mapped. Adds ``brief`` (typed struct),
    ``kinds`` (the JSON type of each top-level field) and ``brief_norm_json``.
    """
    return with_briefs(parsed.filter(F.col("ok")))


def with_briefs(parsed: DataFrame) -> DataFrame:
    """All parsed replies with the columns of ``normalise_briefs``; without a JSON object the brief's fields are NULL."""
    v = F.try_parse_json("brief_text")
    fields = F.from_json("brief_text", "map<string,string>")
    kinds = F.struct(*[_kind(v, f).alias(f) for f in BRIEF_FIELDS])
    base = parsed.select("*", fields.alias("_f"), kinds.alias("kinds"))

    def raw_list(field: str) -> Column:
        return F.when(F.col(f"kinds.{field}") == "ARRAY", F.from_json(F.col("_f")[field], "array<string>"))

    def limited(arr: Column, field: str) -> Column:
        return F.slice(arr, 1, BRIEF_LIST_LIMITS[field])

    text_lists = {}
    for field in TEXT_LISTS:
        as_list = F.when(F.col(f"kinds.{field}") == "STRING", F.array(F.col("_f")[field])).otherwise(
            F.transform(raw_list(field), _item_text))
        text_lists[field] = limited(as_list, field)

    def change(item: Column) -> Column:
        s = F.from_json(item, "struct<title:string,detail:string,severity:string>")
        sev = F.lower(_trim_ws(F.coalesce(s["severity"], F.lit(""))))
        return F.struct(s["title"].alias("title"), s["detail"].alias("detail"),
                        F.when(s["severity"].isNull(), F.lit(None)).otherwise(_lookup(SEVERITY_SYNONYMS, sev)).alias("severity"))

    def action(item: Column) -> Column:
        s = F.from_json(item, "struct<action:string,why:string,owner:string,priority:string,evidence:string>")
        pr = F.lower(_trim_ws(F.coalesce(s["priority"], F.lit(""))))
        return F.struct(s["action"].alias("action"), s["why"].alias("why"),
                        _owner(F.coalesce(s["owner"], F.lit(""))).alias("owner"),
                        _lookup(PRIORITY_SYNONYMS, pr).alias("priority"), s["evidence"].alias("evidence"))

    brief = F.struct(
        F.when(F.col("kinds.headline") == "STRING", F.col("_f")["headline"]).alias("headline"),
        text_lists["executive_summary"].alias("executive_summary"),
        F.transform(limited(raw_list("what_changed"), "what_changed"), change).alias("what_changed"),
        text_lists["likely_drivers"].alias("likely_drivers"),
        text_lists["risks"].alias("risks"),
        F.transform(limited(raw_list("actions"), "actions"), action).alias("actions"),
        text_lists["data_caveats"].alias("data_caveats"),
    )
    return base.select(*parsed.columns, "kinds", brief.alias("brief")).withColumn("brief_norm_json", F.to_json("brief"))


def _violation(cond: Column, message: str) -> Column:
    return F.when(cond, F.lit(message))


def brief_violations(brief: Column, kinds: Column) -> Column:
    """Contract violations of a normalised brief, as ``field: problem`` texts in field order."""
    def between(arr: Column, lo: int, hi: int) -> Column:
        return arr.isNull() | (F.size(arr) < lo) | (F.size(arr) > hi)

    changes, actions = brief["what_changed"], brief["actions"]
    change_ok = F.forall(changes, lambda c: c["title"].isNotNull() & c["detail"].isNotNull() & c["severity"].isin(BRIEF_SEVERITIES))
    action_ok = F.forall(actions, lambda a: a["action"].isNotNull() & a["why"].isNotNull() & a["evidence"].isNotNull()
                         & a["owner"].isin(BRIEF_OWNERS) & a["priority"].isin(BRIEF_PRIORITIES))

    def optional_list(field: str) -> Column:
        present = kinds[field].isNotNull() & (kinds[field] != "NULL")
        return present & (brief[field].isNull() | (F.size(brief[field]) > BRIEF_LIST_LIMITS[field]))

    checks = [
        _violation(brief["headline"].isNull(), "headline: missing or not text"),
        _violation(between(brief["executive_summary"], 2, 4), "executive_summary: needs 2 to 4 texts"),
        _violation(between(changes, 1, 5) | ~F.coalesce(change_ok, F.lit(False)), "what_changed: needs 1 to 5 items with title, detail and a known severity"),
        _violation(optional_list("likely_drivers"), "likely_drivers: at most 4 texts"),
        _violation(optional_list("risks"), "risks: at most 4 texts"),
        _violation(between(actions, 1, 3) | ~F.coalesce(action_ok, F.lit(False)), "actions: needs 1 to 3 items with action, why, evidence, a known owner and priority"),
        _violation(optional_list("data_caveats"), "data_caveats: at most 4 texts"),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def check_brief_contract(normalised: DataFrame) -> DataFrame:
    """Per reply: contract violations of its normalised brief, their count and validity."""
    return normalised.select(
        "reply_id", brief_violations(F.col("brief"), F.col("kinds")).alias("violations")
    ).select("reply_id", (F.size("violations") == 0).alias("valid"), F.size("violations").cast("int").alias("n_violations"), "violations")
