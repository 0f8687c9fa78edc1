"""Convert tool-use conversation logs to ordered, validated, canonical JSON using only built-in Spark functions.

A message has `conv_id`, `turn`, `role` and `text`. It may contain `tool_calls`, each with an `id`, a `name`,
`arguments` as a JSON string and the ids it `depends_on`; or it may be the result of the call `tool_call_id`. Tools
have a `name` and `parameters` as a JSON Schema.

Results are joined to calls by id, regardless of their position in the log. A message whose calls depend on each other
is split into stages so that the output is in topological order: each call precedes its result, and each result
precedes the calls that depend on it. No step holds more than one part of a conversation, so long conversations do not
cause partition skew.

Messages are joined and sorted without their text. The text is read again at the end and shuffled directly to the part
in which it is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.json_schema import find_violations
from rowguard.llm.tables import ScratchSpace, content_hash, keep, with_global_rank
from rowguard.operators.joins import lookup_join

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_PER_PART = 1000

_ROW_BYTES = 64


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Join tool calls to their results and validate them, returning one row per message and stage.

    The output columns are `conv_id`, `part`, `position`, `turn`, `role`, `n_calls`, `json` and `problems`. Positions
    are zero-based within a conversation, and each part holds up to `messages_per_part` of them.

    The JSON has recursively sorted keys, no whitespace and no null fields. Nothing is dropped; `problems` lists the
    validation errors: `missing_id`, `duplicate_id` (the first call keeps the id), `missing_result`, `unknown_tool`,
    `malformed_arguments` (kept as a string), schema violations, `unknown_dependency`, `later_dependency`,
    `cyclic_dependency` (these calls sort last), `orphan_result` (keeps its position) and `duplicate_result`.

    Null conversation ids form one conversation. Null turns sort first, ties are broken by content hash, and duplicate
    rows are kept. If a tool has several schemas, the lexicographically smallest is used. Other columns are dropped.
    """
    if messages_per_part < 1:
        raise ValueError("a part must hold at least one message")
    normalized = _normalize_messages(messages)
    with ScratchSpace(messages.sparkSession) as scratch:
        log = with_global_rank(
            normalized.drop("role", "text"),
            "conv_id",
            "turn",
            "content",
            scratch=scratch,
        )
        log = log.withColumnRenamed("rank", "message_no").select(
            "*", _join_key(F.col("tool_call_id"), F.col("message_no"))
        )
        calls = scratch.keep(_explode_calls(log))
        first_seen = scratch.keep(_first_call_and_result(calls, log)).hint(
            "shuffle_hash"
        )
        stages = _group_by_stage(_validate_calls(calls, first_seen, tools))
        entries = _build_entries(
            lookup_join(log, first_seen, ["link"], "left").join(
                stages, "message_no", "left"
            )
        )
        ranked = with_global_rank(entries, "place")
    index_in_part = (
        F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("rank")) - 1
    )
    position = (F.col("part") * messages_per_part + index_in_part).alias("position")
    n_calls = F.coalesce(F.array_size("calls"), F.lit(0)).alias("n_calls")
    partitioned = _assign_parts(ranked.drop("place"), normalized, messages_per_part)
    return partitioned.select(
        "conv_id",
        "part",
        position,
        "turn",
        "role",
        n_calls,
        _message_json().alias("json"),
        "problems",
    )


def render_conversations(linked_messages: DataFrame) -> DataFrame:
    """Aggregate `link_tool_calls` output into one JSON array per conversation and part, without another shuffle."""
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "json", "problems"))
    )
    return linked_messages.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.flatten(sorted_messages["problems"]).alias("problems"),
        F.concat(
            F.lit("["), F.array_join(sorted_messages["json"], ","), F.lit("]")
        ).alias("json"),
    )


def _join_key(call_id: Column, salt: Column) -> Column:
    """Build the join key for a call id. Null ids are salted so that they match nothing and do not form a hot key."""
    fields = {
        "conv_id": F.col("conv_id"),
        "id": call_id,
        "unnamed": F.when(call_id.isNull(), salt),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "link"
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones and add a hash of each message as `content`."""

    def normalize_call(call: Column) -> Column:
        depends_on = F.array_compact(F.coalesce(call["depends_on"], F.array())).alias(
            "depends_on"
        )
        return F.struct(
            *(call[name].alias(name) for name in ("id", "name", "arguments")),
            depends_on,
        )

    calls = (
        F.coalesce(F.transform("tool_calls", normalize_call), F.array())
        .cast(CALLS_TYPE)
        .alias("tool_calls")
    )
    string_cols = [
        F.col(name).cast("string") for name in ("role", "text", "tool_call_id")
    ]
    normalized = messages.select("conv_id", "turn", *string_cols, calls)
    return normalized.withColumn("content", content_hash(normalized))


def _stage_numbers(dependencies: Column) -> Column:
    """Compute each call's topological level (Kahn's algorithm) from the indices of its dependencies.

    The level is null for calls that are part of a cycle or depend on one.
    """

    def make_state(stages: Column, converged: Column) -> Column:
        return F.struct(stages.alias("stages"), converged.alias("settled"))

    def update_state(state: Column, _: Column) -> Column:
        def apply_dependency(stage: Column, index: Column) -> Column:
            upstream_stage = state["stages"][index]
            return F.when(
                stage.isNotNull() & upstream_stage.isNotNull(),
                F.greatest(stage, upstream_stage + 1),
            )

        stages = F.transform(
            dependencies,
            lambda indices: F.aggregate(indices, F.lit(0), apply_dependency),
        )
        return F.when(state["settled"], state).otherwise(
            make_state(stages, stages == state["stages"])
        )

    initial_stages = F.array_repeat(F.lit(None).cast("int"), F.size(dependencies))
    return F.aggregate(
        dependencies,
        make_state(initial_stages, F.lit(False)),
        update_state,
        lambda state: state["stages"],
    )


def _explode_calls(log: DataFrame) -> DataFrame:
    """Return one row per call, with the sort key `place`: message number, stage and call number."""

    def get_dependency_indices(call: Column) -> Column:
        indices = F.transform(
            call["depends_on"],
            lambda dep_id: F.array_position("tool_calls.id", dep_id).cast("int") - 1,
        )
        return F.filter(indices, lambda index: index >= 0)

    staged = log.withColumn("needs", F.transform("tool_calls", get_dependency_indices))
    staged = staged.withColumn("stage", _stage_numbers(F.col("needs")))
    pairs = F.posexplode(F.arrays_zip("tool_calls", "stage")).alias("call_no", "pair")
    calls = staged.select(
        "conv_id", "message_no", F.size("tool_calls").alias("n_calls"), pairs
    )
    sort_key = F.struct(
        "message_no", F.coalesce("pair.stage", "n_calls").alias("stage"), "call_no"
    ).alias("place")
    calls = calls.select(
        "conv_id", "pair.tool_calls.*", sort_key, F.isnull("pair.stage").alias("cyclic")
    )
    return calls.select("*", _join_key(F.col("id"), F.col("place.message_no")))


def _first_call_and_result(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first call and the first result for each call id."""
    occurrences = calls.select("link", "place").unionByName(
        log.select("link", "message_no"), allowMissingColumns=True
    )
    by_call_id = occurrences.filter("link.id IS NOT NULL").groupBy("link")
    return by_call_id.agg(
        F.min("place").alias("first_call"), F.min("message_no").alias("first_result")
    )


def _flags(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _validate_calls(
    calls: DataFrame, first_seen: DataFrame, tools: DataFrame
) -> DataFrame:
    """Canonicalize each call's `arguments` and list its validation errors in `problems`."""
    deps = calls.select("conv_id", "place", F.explode("depends_on").alias("id"))
    deps = lookup_join(
        deps.select("place", _join_key(F.col("id"), F.col("place.message_no"))),
        first_seen,
        ["link"],
        "left",
    )
    dependency_flags = deps.groupBy("place").agg(
        F.bool_or(F.isnull("first_call")).alias("needs_unknown"),
        F.bool_or(F.col("first_call.message_no") > F.col("place.message_no")).alias(
            "needs_later"
        ),
    )
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    joined = lookup_join(
        lookup_join(calls, schemas, ["name"], "left"), first_seen, ["link"], "left"
    )
    joined = joined.join(
        dependency_flags.filter("needs_unknown OR needs_later"), "place", "left"
    )
    parsed = joined.withColumns(
        {
            "value": F.try_parse_json("arguments"),
            "schema": F.try_parse_json("parameters"),
        }
    )
    flags = _flags(
        missing_id=F.isnull("id"),
        duplicate_id=F.col("first_call") != F.col("place"),
        missing_result=F.isnull("first_result"),
        unknown_dependency=F.col("needs_unknown"),
        later_dependency=F.col("needs_later"),
        cyclic_dependency=F.col("cyclic"),
        unknown_tool=F.isnull("schema"),
        malformed_arguments=F.isnull("value"),
    )
    both_parsed = F.isnotnull("value") & F.isnotnull("schema")
    problems = F.when(
        both_parsed, F.concat(flags, find_violations(F.col("value"), F.col("schema")))
    ).otherwise(flags)
    canonical_args = F.to_json(F.coalesce("value", F.col("arguments").cast("variant")))
    return parsed.select(
        "place",
        "id",
        "name",
        canonical_args.alias("arguments"),
        problems.alias("problems"),
    )


def _group_by_stage(validated_calls: DataFrame) -> DataFrame:
    """Group calls by message and stage. `opens` marks the first stage of each message."""

    def get_stage_calls(stage: Column) -> Column:
        return F.filter("calls", lambda call: call["stage"] == stage)

    call = F.struct(
        "place.stage", "place.call_no", "id", "name", "arguments", "problems"
    )
    by_message = validated_calls.groupBy("place.message_no").agg(
        F.array_sort(F.collect_list(call)).alias("calls")
    )
    stages = F.transform(F.array_distinct("calls.stage"), get_stage_calls)
    exploded = by_message.select(
        "message_no", F.posexplode(stages).alias("stage_no", "calls")
    )
    return exploded.select(
        "message_no", (F.col("stage_no") == 0).alias("opens"), "calls"
    )


def _build_entries(df: DataFrame) -> DataFrame:
    """Compute the sort key and validation errors for each message and stage."""
    result_flags = _flags(
        orphan_result=F.isnotnull("tool_call_id") & F.isnull("first_call"),
        duplicate_result=F.col("first_result") != F.col("message_no"),
    )
    stage = F.coalesce(F.get("calls.stage", 0), F.lit(0)).alias("stage")
    default_sort_key = F.struct("message_no", stage, F.lit(-1).alias("call_no"))
    sort_key = F.coalesce(
        F.when(F.isnull("calls"), F.col("first_call")), default_sort_key
    ).alias("follows")
    return df.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(sort_key, "message_no").alias("place"),
        "content",
        "opens",
        "calls",
        F.concat(
            result_flags, F.coalesce(F.flatten("calls.problems"), F.array())
        ).alias("problems"),
    )


def _assign_parts(
    entries: DataFrame, messages: DataFrame, messages_per_part: int
) -> DataFrame:
    """Add `part` and the message payload to each ranked entry, repartitioning by `conv_id` and `part`.

    Only payloads from multi-part conversations need a join to find their part.
    """
    sizes = entries.groupBy("conversation").agg(
        F.min("rank").alias("first_rank"), F.count("*").alias("n_entries")
    )
    multipart_convs = keep(
        sizes.filter(F.col("n_entries") > messages_per_part).drop("n_entries")
    )
    n_bytes = (
        multipart_convs.agg(
            F.sum(F.octet_length(F.to_json("conversation")) + _ROW_BYTES)
        ).first()[0]
        or 0
    )

    def join_multipart(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, multipart_convs, ["conversation"], how, n_bytes)

    join_keys = ["conversation", "content"]
    with_parts = join_multipart(entries, "left").withColumn(
        "part", F.expr(f"(rank - first_rank) DIV {messages_per_part}")
    )
    payload = F.struct("turn", "role", "text", "tool_call_id").alias("said")
    payloads = messages.select(
        F.struct("conv_id").alias("conversation"), "content", payload
    )
    if n_bytes:
        part_mapping = (
            with_parts.filter("part IS NOT NULL").select(*join_keys, "part").distinct()
        )
        multipart_payloads = lookup_join(
            part_mapping,
            join_multipart(payloads, "left_semi").dropDuplicates(join_keys),
            join_keys,
        )
        payloads = join_multipart(payloads, "left_anti").unionByName(
            multipart_payloads, allowMissingColumns=True
        )
    return (
        with_parts.unionByName(payloads, allowMissingColumns=True)
        .withColumns(
            {
                "conv_id": F.col("conversation.conv_id"),
                "part": F.coalesce("part", F.lit(0)),
            }
        )
        .repartition("conv_id", "part")
        .withColumn(
            "said",
            F.first("said", ignorenulls=True).over(
                Window.partitionBy("conv_id", "part", "content")
            ),
        )
        .filter("rank IS NOT NULL")
        .select("conv_id", "part", "rank", "opens", "calls", "problems", "said.*")
    )


def _message_json() -> Column:
    """Serialize a message or one of its stages to JSON.

    Fields are listed in sorted order, and variants keep their keys sorted.
    """

    def format_call(call: Column) -> Column:
        return F.struct(
            F.parse_json(call["arguments"]).alias("arguments"),
            *(call[n].alias(n) for n in ("id", "name")),
        )

    fields = {
        "content": F.when(F.coalesce("opens", F.lit(True)), F.col("text")),
        "role": F.col("role"),
        "tool_call_id": F.col("tool_call_id"),
        "tool_calls": F.transform("calls", format_call),
    }
    return F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())))
