"""Link tool calls in chats to their results and write them as canonical JSON.

A call and its result share an identifier within a conversation.  A call may use
another one's result by naming it, ``"${identifier}"``, in its arguments; calls
are ordered so that each comes after those it uses.  Every call is one row, so a
conversation of any length is spread over tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.components import materialise

USES = r'"\$\{([^}"]+)\}"'
JSON_TYPES = {
    "string": str,
    "boolean": bool,
    "integer": int,
    "number": (int, float),
    "array": list,
    "object": dict,
    "null": type(None),
}


def has_type(value: object, kind: str) -> bool:
    """Whether a value has a JSON type; true and false are no numbers."""
    return isinstance(value, JSON_TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_errors(value: object, schema: Mapping, at: str = "arguments") -> list[str]:
    """Breaches of a JSON schema's type, enum, required, properties, additionalProperties and items."""
    if isinstance(value, str) and value.startswith("${") and value.endswith("}"):
        return []  # the value is known only once the other call has run
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{i}]")]
    return errors


def canonical(value: object) -> str:
    """JSON with sorted keys and no optional white space; equal values give equal texts.

    Half of a character, as in a text that was cut off, becomes U+FFFD.  Numbers that JSON
    cannot write raise a ValueError.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return whole_characters(text)


def whole_characters(text: str) -> str:
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def describe_call(name: str | None, call_id: str, arguments: str | None, result: str | None, schemas: Mapping) -> tuple[list[str], str]:
    """Errors of a call and its record with arguments and result; unreadable arguments stay text."""
    record = {"id": call_id, "name": name, "result": result}
    try:
        parsed = json.loads(arguments or "{}", parse_constant=_no_number)
        errors = schema_errors(parsed, schemas[name]) if name in schemas else ["name: unknown tool"]
        return [whole_characters(e) for e in errors], canonical(record | {"arguments": parsed})
    except ValueError:
        errors = ["arguments: not JSON"]
    except RecursionError:
        errors = ["arguments: nested too deeply"]
    return errors, canonical(record | {"arguments": arguments})


def call_depths(uses: DataFrame) -> DataFrame:
    """Longest chain of used calls below each call of ``uses`` (``conv_id``, ``call_id``, ``used``).

    Each use says that a call is at least so many steps (``plus``) deeper than another, and
    at least so deep (``least``).  In every round a use of a call that itself waits for one
    other is passed on to that one, so chains shrink by half.  Calls on or behind a cycle
    are left out: their uses are passed on until they are longer than all calls together.
    """
    call = ["conv_id", "call_id"]
    waiting = materialise(uses.select(*call, "used", F.lit(1).cast("long").alias("plus"), F.lit(1).cast("long").alias("least")).distinct())
    longest, seen = waiting.select(*call).distinct().count(), None
    while True:
        known = waiting.groupBy(*call).agg(
            F.count("used").alias("open"), F.max("least").alias("least"), F.max(F.when(F.col("used").isNotNull(), F.struct("used", "plus"))).alias("next")
        )
        now = waiting.where(F.col("used").isNotNull()).agg(F.count("*"), F.sum("plus")).first()
        if not now[0] or now == seen:
            return known.where("open = 0").select(*call, F.col("least").cast("int").alias("depth"))
        seen = now
        below = known.select("conv_id", F.col("call_id").alias("used"), "open", F.col("least").alias("below"), "next")
        passed = F.coalesce("open", F.lit(0)) <= 1
        moves = passed & F.col("used").isNotNull() & (F.col("plus") <= longest)
        moved = waiting.join(below, ["conv_id", "used"], "left").select(
            *call,
            F.when(moves, F.col("next.used")).otherwise(F.col("used")).alias("used"),
            F.when(moves, F.col("plus") + F.coalesce("next.plus", F.lit(0))).otherwise(F.col("plus")).alias("plus"),
            F.when(moves, F.greatest("least", F.col("plus") + F.coalesce("below", F.lit(0)))).otherwise(F.col("least")).alias("least"),
        )
        waiting = materialise(moved.groupBy(*call, "used").agg(F.max("plus").alias("plus"), F.max("least").alias("least")))


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call in ``messages``, linked to its result, checked and serialised.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (array of id,
    name, arguments as JSON text) and, on results, ``tool_call_id``.  ``schemas``
    gives each tool's JSON schema of arguments.

    Returns ``conv_id``, ``call_id``, ``name``, ``depth``, ``turn``, ``result_turn``,
    ``errors`` and ``record``.  Sorting a conversation by depth, turn and call_id
    puts every call after those it uses; depth is null on a cycle.  Where an
    identifier repeats, the first call and the first result count.  A call
    without a result has a null ``result_turn``; results without a call and calls
    without an identifier are left out.
    """
    listed = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    calls = (
        listed.where("conv_id IS NOT NULL AND call.id IS NOT NULL")
        .groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(F.min(F.struct("turn", "place", "call.name", "call.arguments")).alias("first"))
        .select("conv_id", "call_id", "first.turn", "first.name", "first.arguments")
    )
    calls = materialise(calls)
    results = (
        messages.where("tool_call_id IS NOT NULL")
        .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
        .agg(F.min(F.struct(F.col("turn").alias("result_turn"), F.col("text").alias("result"))).alias("first"))
        .select("conv_id", "call_id", "first.*")
    )
    named = calls.select("conv_id", "call_id", F.explode(F.regexp_extract_all("arguments", F.lit(USES), F.lit(1))).alias("used"))
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    uses = named.distinct().join(known, ["conv_id", "used"], "left_semi").select("conv_id", "call_id", "used")
    depths = call_depths(uses).withColumn("placed", F.lit(True))
    tied = uses.select("conv_id", "call_id").distinct().withColumn("tied", F.lit(True))

    @F.pandas_udf("errors array<string>, record string")
    def described(name: pd.Series, call_id: pd.Series, arguments: pd.Series, result: pd.Series) -> pd.DataFrame:
        rows = [describe_call(*row, schemas) for row in zip(name, call_id, arguments, result)]
        return pd.DataFrame(rows, columns=["errors", "record"])

    key = ["conv_id", "call_id"]
    linked = calls.join(results, key, "left").join(tied, key, "left").join(depths, key, "left")
    depth = F.when(F.col("placed") | F.col("tied").isNull(), F.coalesce("depth", F.lit(0)))
    checked = linked.select("*", described("name", "call_id", "arguments", "result").alias("d"))
    return checked.select("conv_id", "call_id", "name", depth.alias("depth"), "turn", "result_turn", "d.errors", "d.record")
