"""Coerce parsed model responses to the label template, validate them and report schema violations.

The expressions are generated from the template's schema and operate on the VARIANT column `document`.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    map_from_entries,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_variant_get,
)
from pyspark.sql.types import DataType, StructField, StructType

from jobsift.functions.json import VARIANT_MAP_TYPE
from jobsift.functions.text import string_array_literal
from jobsift.operators.parallel import disable_broadcast
from jobsift.schemas import (
    BIGINT,
    BOOLEAN,
    LABEL_TEMPLATE,
    LEAF_BY_NAME,
    LEAVES,
    TEXT,
    TEXTS,
    Leaf,
)

# Earlier prompts used different names for these two list fields.
LEGACY_FIELD_NAMES = {
    "database_technologies": "databases",
    "other_benefits_keywords": "other_benefits",
}

# SQL that converts a response's `value` to each leaf type.
_CONVERSIONS = {
    TEXT: "CASE WHEN schema_of_variant(value) = 'STRING' THEN value::string END",
    BOOLEAN: "CASE WHEN schema_of_variant(value) = 'BOOLEAN' THEN value::boolean END",
    BIGINT: r"""CASE schema_of_variant(value) WHEN 'BIGINT' THEN value::bigint
        WHEN 'STRING' THEN try_cast(regexp_extract(value::string, r'^[0-9]+\z', 0) AS bigint) END""",
    TEXTS: """CASE WHEN size(value) > 0
        THEN filter(value, item -> schema_of_variant(item) = 'STRING')::array<string> ELSE array() END""",
}
_LEAVES_BY_TYPE = {
    data_type: [leaf for leaf in LEAVES if leaf.data_type == data_type]
    for data_type in _CONVERSIONS
}


def _label_structs_sql(
    leaf_sql: Callable[[Leaf], str], schema: StructType = LABEL_TEMPLATE
) -> list[str]:
    """Build SQL for the seven label structs, using `leaf_sql` to generate each leaf expression."""

    def field_sql(field: StructField) -> str:
        if isinstance(field.dataType, StructType):
            return f"struct({', '.join(_label_structs_sql(leaf_sql, field.dataType))})"
        return leaf_sql(LEAF_BY_NAME[field.name])

    return [f"{field_sql(field)} AS {field.name}" for field in schema]


def _variant_schema_ddl(schema: StructType) -> str:
    """Build DDL for the template with VARIANT leaves, so that a single cast extracts every field."""

    def field_ddl(field: StructField) -> str:
        if isinstance(field.dataType, StructType):
            return f"{field.name}: {_variant_schema_ddl(field.dataType)}"
        if field.name in LEGACY_FIELD_NAMES:
            return f"{field.name}: variant, {LEGACY_FIELD_NAMES[field.name]}: variant"
        return f"{field.name}: {'array<variant>' if field.dataType == TEXTS else 'variant'}"

    return f"struct<{', '.join(map(field_ddl, schema))}>"


def _variant_leaf_sql(leaf: Leaf) -> str:
    path = f"unchecked.{leaf.path}"
    if leaf.name not in LEGACY_FIELD_NAMES:
        return path
    return f"try_cast(coalesce({path}, {path.replace(leaf.name, LEGACY_FIELD_NAMES[leaf.name])}) AS array<variant>)"


def with_filled_label(documents: DataFrame) -> DataFrame:
    """Add the seven label structs, with every field present regardless of the document's contents.

    A missing, null or wrongly typed value takes its default: an empty list, a null scalar or a struct of
    defaults. Digit strings are cast to integers. Non-string list items and unknown keys are dropped.
    All leaves of the same type are converted as one array to keep the query plan small.
    """

    def conversion_sql(data_type: DataType) -> str:
        values = ", ".join(map(_variant_leaf_sql, _LEAVES_BY_TYPE[data_type]))
        return f"transform(array({values}), value -> {_CONVERSIONS[data_type]}) AS {data_type.typeName()}_leaves"

    def converted_leaf_sql(leaf: Leaf) -> str:
        return f"{leaf.data_type.typeName()}_leaves[{_LEAVES_BY_TYPE[leaf.data_type].index(leaf)}]"

    return (
        documents.withColumn(
            "unchecked",
            try_variant_get("document", "$", _variant_schema_ddl(LABEL_TEMPLATE)),
        )
        .selectExpr("*", *map(conversion_sql, _CONVERSIONS))
        .selectExpr(*documents.columns, *_label_structs_sql(converted_leaf_sql))
    )


def _variant_type_prefix(data_type: DataType) -> str:
    """Return the prefix of the `schema_of_variant` output for a value of this type."""
    return (
        "OBJECT"
        if isinstance(data_type, StructType)
        else data_type.simpleString().upper()
    )


def _allowed_schema_pattern(data_type: DataType) -> str:
    """Build a regex matching every `schema_of_variant` output allowed for this part of the template."""
    if isinstance(data_type, StructType):
        field_patterns = "|".join(
            f"{field.name}: {_allowed_schema_pattern(field.dataType)}"
            for field in data_type
        )
        return f"(?:VOID|OBJECT<(?:(?:{field_patterns})(?:, )?)*>)"
    alternatives = {TEXTS: "|ARRAY<VOID>", BIGINT: "|STRING"}.get(data_type, "")
    return f"(?:VOID|{_variant_type_prefix(data_type)}{alternatives})"


def conforms_to_template() -> Column:
    """Check whether the document can be loaded into the label table without data loss.

    Keys may be missing or null, integers may be digit strings, and a top-level job_id is ignored.
    """
    without_id = f"to_variant_object(map_filter(try_cast(document AS {VARIANT_MAP_TYPE}), (key, _) -> key != 'job_id'))"
    body = expr(
        f"if(try_variant_get(document, '$.job_id') IS NULL, document, {without_id})"
    )
    integer_values = ", ".join(
        f"try_variant_get(document, '$.{leaf.path}')"
        for leaf in _LEAVES_BY_TYPE[BIGINT]
    )
    integers_valid = f"forall(array({integer_values}), value -> value::string IS NULL OR {_CONVERSIONS[BIGINT]} IS NOT NULL)"
    return schema_of_variant(body).rlike(
        rf"^{_allowed_schema_pattern(LABEL_TEMPLATE)}\z"
    ) & expr(integers_valid)


def _key_checks_sql(
    schema: StructType, parent_keys: tuple[str, ...] = ()
) -> Iterator[str]:
    """For each template object, yield SQL that returns key_path and problem for every expected or actual key."""
    expected_types = ", ".join(
        f"'{field.name}', '{_variant_type_prefix(field.dataType)}'" for field in schema
    )
    path = ".".join(["$", *parent_keys])
    prefix = ".".join([*parent_keys, ""])
    yield f"""coalesce(map_values(map_zip_with(
        map({expected_types}),
        try_variant_get(document, '{path}', '{VARIANT_MAP_TYPE}'),
        (key, wanted, value) -> struct('{prefix}' || key AS key_path, CASE
            WHEN wanted IS NULL THEN 'unknown'
            WHEN value IS NULL THEN 'missing'
            WHEN is_variant_null(value) THEN 'null'
            WHEN NOT startswith(replace(schema_of_variant(value), 'VOID', 'STRING'), wanted) THEN 'wrong_type'
        END AS problem))), array())"""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _key_checks_sql(field.dataType, (*parent_keys, field.name))


def find_template_violations() -> Column:
    """Return the document's distinct (key_path, problem) pairs: 'missing', 'null', 'wrong_type' or 'unknown'.

    Type checks are strict, so "3" is not an integer. Fields nested under a violation are not checked.
    """
    checks = concat(*map(expr, _key_checks_sql(LABEL_TEMPLATE)))
    return array_distinct(F.filter(checks, lambda check: check["problem"].isNotNull()))


def build_answers(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Add a raw_json label to each posting, built from (job_id, field, item) rows with string items.

    List fields get their distinct items in alphabetical order; scalar fields get the first of those items.
    """

    def aggregated_leaf_sql(leaf: Leaf) -> str:
        items_sql = f"by_leaf[{LEAVES.index(leaf)}]"
        return (
            items_sql
            if leaf.is_list
            else f"try_cast(get({items_sql}, 0) AS {leaf.data_type.simpleString()})"
        )

    per_posting = (
        items.groupBy("job_id", "field")
        .agg(sort_array(collect_set("item")).alias("items"))
        .groupBy("job_id")
        .agg(map_from_entries(collect_list(struct("field", "items"))).alias("by_field"))
    )
    label_sql = f"to_json(struct({', '.join(_label_structs_sql(aggregated_leaf_sql))}), map('ignoreNullFields', 'false')) AS raw_json"
    by_leaf = transform(
        string_array_literal(LEAF_BY_NAME),
        lambda name: coalesce(col("by_field")[name], array()),
    )
    joined = postings.join(disable_broadcast(per_posting), "job_id", "left")
    return joined.withColumn("by_leaf", by_leaf).selectExpr(
        *postings.columns, label_sql
    )
