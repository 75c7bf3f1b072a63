"""VARIANT expressions for strict parsing of JSON lines with an unknown schema."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.session import session_settings

# The parser allows at most 1,000 levels of nesting, and ``parse_json_strict`` adds one.
MAX_DEPTH = 999

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NODES_TYPE = "ARRAY<STRUCT<path: STRING, value: VARIANT>>"
_FIELDS_TYPE = "ARRAY<STRUCT<path: STRING, json_type: STRING>>"


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow duplicate JSON keys, keeping the last value, for plans built and executed within the context."""
    return session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_json_strict(text: Column, data_type: str = "VARIANT") -> Column:
    """Parse text containing exactly one JSON value of ``data_type``; return null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel, which is the second element only if the text is one value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "BIGINT") == sentinel,
            F.try_variant_get(parsed, "$[0]", data_type),
        )

    return bind(wrapped, unwrap)


def cast_variant_strict(value: Column, data_type: str) -> Column:
    """Cast a VARIANT to 'BIGINT' or 'STRING', returning null on a type mismatch. Quoted numbers are strings."""
    return F.when(F.schema_of_variant(value) == data_type, value.cast(data_type))


def nesting_depth(text: Column) -> Column:
    """Return the maximum nesting depth of brackets outside string literals, without parsing the JSON."""
    brackets = F.regexp_extract_all(
        F.regexp_replace(text, _STRING_PATTERN, ""), F.lit(r"[\[\]{}]"), 0
    )

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc.depth + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(acc.deepest, depth).alias("deepest")
        )

    return F.aggregate(
        brackets,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest")),
        update_depth,
    ).deepest


def extract_field_types(text: Column) -> Column:
    """List ``(path, json_type)`` for every value at any depth of a JSON object; null for any other input.

    Paths join keys with '.' and append '[]' for array elements. The tree is traversed breadth-first.
    """
    # Truncate long digit runs so that integers of any length parse as BIGINT; other numbers never do.
    truncated_text = F.regexp_replace(
        text, rf"({_STRING_PATTERN})|(\d{{9}})\d++", "$1$2"
    )

    def visit_level(acc: Column, _: Column) -> Column:
        def accumulate(expanded: Column) -> Column:
            fields = F.transform(expanded, lambda node: node.dropFields("children"))
            return F.struct(
                F.flatten(expanded.children).alias("nodes"),
                F.concat(acc.found, fields).alias("found"),
            )

        next_acc = bind(
            F.transform(F.transform(acc.nodes, _with_members_and_items), _expand_node),
            accumulate,
        )
        return F.when(F.size(acc.nodes) > 0, next_acc).otherwise(acc)

    initial = F.struct(
        _member_nodes(
            F.lit(""),
            _as_object(
                bind(truncated_text, lambda json_text: parse_json_strict(json_text))
            ),
        ),
        F.array(),
    )
    levels = F.sequence(
        F.lit(0), F.least(F.regexp_count(text, F.lit(r"[\[{]")), F.lit(MAX_DEPTH))
    )
    return F.aggregate(
        levels,
        initial.cast(f"STRUCT<nodes: {_NODES_TYPE}, found: {_FIELDS_TYPE}>"),
        visit_level,
        lambda acc: F.when(acc.nodes.isNotNull(), acc.found),
    )


def _as_object(value: Column) -> Column:
    return value.try_cast("MAP<STRING, VARIANT>")


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _member_nodes(prefix: Column, members: Column) -> Column:
    return F.transform(
        F.map_entries(members),
        lambda member: _node(F.concat(prefix, member.key), member.value),
    )


def _with_members_and_items(node: Column) -> Column:
    return node.withField("members", _as_object(node.value)).withField(
        "items", node.value.try_cast("ARRAY<VARIANT>")
    )


def _expand_node(node: Column) -> Column:
    scalar_types = {
        "STRING": "string",
        "BIGINT": "integer",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    scalar_type_map = F.create_map(
        *(F.lit(name) for entry in scalar_types.items() for name in entry)
    )
    json_type = (
        F.when(node.members.isNotNull(), "object")
        .when(node.items.isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_type_map[F.schema_of_variant(node.value)], F.lit("float"))
        )
    )
    children = F.coalesce(
        _member_nodes(F.concat(node.path, F.lit(".")), node.members),
        F.transform(
            node.items, lambda item: _node(F.concat(node.path, F.lit("[]")), item)
        ),
        F.array(),
    )
    return F.struct(
        node.path.alias("path"),
        json_type.alias("json_type"),
        children.alias("children"),
    )
