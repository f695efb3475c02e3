"""Formats conversations that hold tool calls as canonical JSON, with built-in functions only."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektally.llm.json_schema import matches_schema
from weektally.operators.numbering import number_rows
from weektally.session import staging

CALL, RESULT = "tool_call", "tool"

_TOOL_COLUMNS = {
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """``conv_id, position, turn, role, call_id, faults, json`` for each message.

    ``messages`` has ``conv_id, turn, role, text``. A row of role ``tool_call`` also has a
    ``call_id``, a ``tool``, its ``arguments`` as JSON text, and the ids that it ``depends_on``. A
    row of role ``tool`` is the result of its ``call_id``. ``tools`` gives each tool's JSON Schema.

    ``position`` counts from 1 by turn. Within a turn the plain messages come first, then the calls,
    each after all that it depends on and otherwise by id. A result follows its call directly,
    whenever it was logged. ``json`` has sorted keys at every depth, no spaces and no null fields.

    Nothing is dropped for being wrong. ``faults`` names what is: ``missing_id``, ``duplicate_id``,
    ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``, ``unknown_dependency`` (on no
    call of this or an earlier turn), ``cyclic_dependency`` (in or behind a cycle; such calls end
    their turn), ``unanswered_call``, ``orphan_result``, ``early_result``, ``repeated_result``.

    A repeated row counts once, and remaining ties go by the JSON text. A null ``conv_id`` is one
    conversation, a null turn comes first, and a null role is a plain message. Texts are kept whole,
    be they empty or long. Absent tool columns are null, other columns are ignored, and no rows give
    no rows. No conversation has to fit into one task.
    """
    absent = {
        name: F.lit(None) for name in _TOOL_COLUMNS if name not in messages.columns
    }
    typed = (F.col(name).cast(kind).alias(name) for name, kind in _TOOL_COLUMNS.items())
    rows = messages.withColumns(absent).select(
        "conv_id", "turn", "role", "text", *typed
    )
    with staging(messages.sparkSession) as hold:
        uses_tool = _has_role(CALL) | _has_role(RESULT)
        exchanges = hold(
            rows.filter(uses_tool).distinct().withColumn("key", _key("call_id"))
        )
        linked = exchanges.join(
            hold(_join_calls_to_results(exchanges, hold)).hint("shuffle_hash"),
            "key",
            "left",
        )
        judged = (
            linked.unionByName(
                rows.filter(~uses_tool).distinct(), allowMissingColumns=True
            )
            .withColumn("parsed", F.try_parse_json("arguments"))
            .select(
                *("conv_id", "turn", "role", "call_id"),
                _validation_errors(tools).alias("faults"),
                _canonical_json().alias("json"),
                F.coalesce(F.when(_has_role(RESULT), F.col("call_turn")), "turn").alias(
                    "home_turn"
                ),
                F.when(uses_tool, F.coalesce("level", F.lit(0))).alias("level"),
                _has_role(RESULT).alias("answers"),
            )
        )
        order = ["home_turn", "level", "call_id", "answers", "turn", "json"]
        numbered = number_rows(hold(judged), order, "position", within=["conv_id"])
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "faults", "json"
    )


def transcripts(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """``conv_id, part, n_messages, n_calls, faults, json`` from the rows of ``link_tool_calls``.

    ``json`` is the object ``{"messages":[...]}``. A conversation of more than ``messages_per_part``
    goes on in further parts, which count from 0, so no row grows without bound.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    part = F.floor((F.col("position") - 1) / messages_per_part)
    return linked.groupBy("conv_id", part.alias("part")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(_has_role(CALL)).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("faults")))).alias(
            "faults"
        ),
        F.concat(F.lit('{"messages":['), F.array_join(ordered, ","), F.lit("]}")).alias(
            "json"
        ),
    )


def _has_role(role: str) -> Column:
    return F.col("role").eqNullSafe(role)


def _key(call_id: str) -> Column:
    """As a struct, a null ``conv_id`` equals itself in joins."""
    return F.struct("conv_id", F.col(call_id).alias("call_id"))


def _join_calls_to_results(
    exchanges: DataFrame, hold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """One row per identifier. Both sides are reduced first, so a hot id multiplies nothing."""
    named = exchanges.filter(F.col("call_id").isNotNull())
    calls = (
        named.filter(_has_role(CALL))
        .groupBy("key")
        .agg(
            F.count("*").alias("n_calls"),
            F.min("turn").alias("call_turn"),
            F.min("tool").alias("called_tool"),
        )
    )
    results = (
        named.filter(_has_role(RESULT))
        .groupBy("key")
        .agg(F.count("*").alias("n_results"))
    )
    edges = hold(
        named.filter(_has_role(CALL))
        .select("key", "conv_id", "turn", F.explode("depends_on").alias("needed_id"))
        .select("key", "turn", _key("needed_id").alias("needs"))
        .join(
            calls.withColumnRenamed("key", "needs").hint("shuffle_hash"),
            "needs",
            "left",
        )
        .select(
            "key",
            "needs",
            (F.isnull("n_calls") | (F.col("call_turn") > F.col("turn"))).alias(
                "unknown"
            ),
            (F.isnotnull("n_calls") & F.equal_null("call_turn", "turn")).alias(
                "same_turn"
            ),
        )
    )
    unknown = edges.filter("unknown").select("key", "unknown")
    order = (
        _find_blocked_calls(edges.filter("same_turn").select("key", "needs"), hold)
        .unionByName(unknown, allowMissingColumns=True)
        .groupBy("key")
        .agg(*(F.max(name).alias(name) for name in ("level", "cyclic", "unknown")))
    )
    return (
        calls.hint("shuffle_hash")
        .join(results, "key", "full")
        .join(order, "key", "left")
    )


def _find_blocked_calls(
    edges: DataFrame, hold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``key, level, cyclic`` for every round of Kahn's algorithm in which a call still waits.

    Each round releases the edges to calls that wait for nothing. Turns are in order already, so
    there are only as many rounds as the longest chain within one turn has calls.
    """
    waiting, n_edges = None, edges.count()
    for level in count(1):
        blocked = edges.select(F.col("key").alias("needs")).distinct()
        rest = hold(edges.join(blocked, "needs", "left_semi"))
        n_rest = rest.count()
        stuck = n_rest == n_edges
        now = edges.select(
            "key", F.lit(level).alias("level"), F.lit(stuck).alias("cyclic")
        )
        waiting = now if waiting is None else waiting.union(now)
        if stuck or not n_rest:
            return waiting
        edges, n_edges = rest, n_rest


def _validation_errors(tools: Mapping[str, Mapping]) -> Column:
    call = _has_role(CALL)
    result = _has_role(RESULT)
    parsed = F.col("parsed")
    checks = (
        F.when(F.col("tool") == name, matches_schema(parsed, tools[name]))
        for name in tools
    )
    valid = F.coalesce(*checks, F.lit(True))
    conditions = {
        "missing_id": (call | result) & F.isnull("call_id"),
        "duplicate_id": call & (F.col("n_calls") > 1),
        "unknown_tool": call & (F.isnull("tool") | ~F.col("tool").isin(list(tools))),
        "malformed_arguments": call & parsed.isNull(),
        "invalid_arguments": call & parsed.isNotNull() & ~valid,
        "unknown_dependency": call & F.col("unknown"),
        "cyclic_dependency": call & F.col("cyclic"),
        "unanswered_call": call & F.isnull("n_results"),
        "orphan_result": result & F.isnull("n_calls"),
        "early_result": result & (F.col("turn") < F.col("call_turn")),
        "repeated_result": result & (F.col("n_results") > 1),
    }
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )


def _canonical_json() -> Column:
    """A VARIANT keeps its keys sorted. Arguments that do not parse are kept as a string."""
    message = F.struct(
        F.coalesce("parsed", F.col("arguments").cast("variant")).alias("arguments"),
        "call_id",
        F.col("text").alias("content"),
        F.sort_array(F.array_distinct("depends_on")).alias("depends_on"),
        "role",
        F.coalesce("tool", F.when(_has_role(RESULT), F.col("called_tool"))).alias(
            "tool"
        ),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})
