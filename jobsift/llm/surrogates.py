"""Pseudonymise personal data with keyed surrogates, using only built-in Spark functions.

Each distinct identity in the corpus maps to one surrogate, so mentions stay consistent within and across documents.
A surrogate preserves the original's format, script and, for names, gender. Candidates are checked against each other
and against all real values of the same kind, and are regenerated on collision, so the mapping is one-to-one. There
are too few given names for this approach, so they are permuted within their pool instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    first,
    lead,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobsift.llm.corpus import (
    let,
    create_literal_df,
    once,
    read_documents,
    format_spans,
    text_or_empty,
    replace_text,
)
from jobsift.llm.personal_data import (
    GIVEN_NAMES,
    has_personal_data,
    normalise_mention,
    classify_mention,
    flatten_name_pools,
    build_mention_pattern,
    format_like_mention,
)
from jobsift.operators.parallel import lookup
from jobsift.sources.workspace import materialise

SECRET_CONFIG_KEY = "spark.jobsift.surrogates.secret"
# After this many collisions a format is considered saturated, and each further attempt may add one character.
FORMAT_PRESERVING_ATTEMPTS = 6
MAX_ATTEMPTS = 40

# Replacement characters for each regex character class. The first matching class is used.
CHAR_POOLS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴林山田中本",
    r"\p{IsHiragana}": "あかさたなはまやらわきしちにみ",
    r"\p{IsKatakana}": "アカサタナハマヤラワキシチニミ",
    r"\p{IsHangul}": "김이박최정강조윤장임민서준",
    r"\p{IsArabic}": "ابتجحدرسعفكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवसह",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
HEX_CHAR_POOLS = {"[0-9]": "0123456789", "[a-f]": "abcdef"}
# Family name suffixes that indicate gender.
GENDERED_SUFFIX_PATTERN = r"(?<=..)(?:[oe]va?|ová|sk[ia]|dóttir|son|[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηή]ς|[αά]ς)$"


def _keyed_hash(key: str, *values: Column) -> Column:
    return sha2(concat(lit(key), sha2(concat_ws("\x00", *values), 256)), 256)


def _randomise_chars(
    value: Column, seed: Column, extra: int, pools: Mapping[str, str] = CHAR_POOLS
) -> Column:
    """Resample each letter and digit from its pool, prepending `extra` characters from the first character's pool."""

    def sample_char(char: Column, index: Column) -> Column:
        pool = coalesce(
            *(when(char.rlike(char_class), pool) for char_class, pool in pools.items()),
            char,
        )
        return let(
            pool,
            lambda chars: substr(
                chars, pmod(F.hash(seed, index), length(chars)) + 1, lit(1)
            ),
        )

    padded = concat(repeat(left(value, lit(1)), extra), value)
    return array_join(transform(split(padded, ""), sample_char), "")


def _make_suffix_preserving_generator(
    pattern: str,
) -> Callable[[Column, Column, int], Column]:
    def generate(value: Column, seed: Column, extra: int) -> Column:
        stem = _randomise_chars(regexp_replace(value, pattern, ""), seed, extra)
        return concat(stem, regexp_extract(value, pattern, 0))

    return generate


def _generate_card_number(value: Column, seed: Column, extra: int) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""

    def append_check_digit(payload: Column) -> Column:
        numbers = transform(
            sequence(lit(0), lit(9)),
            lambda digit: concat(payload, digit.cast("string")),
        )
        return F.filter(numbers, lambda number: call_function("luhn_check", number))[0]

    middle = substr(value, lit(2), length(value) - 2)
    return let(
        concat(left(value, lit(1)), _randomise_chars(middle, seed, extra)),
        append_check_digit,
    )


def _generate_iban(value: Column, seed: Column, extra: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = left(value, lit(2))

    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_mod97
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    return let(_randomise_chars(substr(value, lit(5)), seed, extra), build_iban)


def _generate_ip_address(value: Column, seed: Column, extra: int) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless the format is saturated (`extra` > 0)."""

    def sample_octet(octet: Column, index: Column) -> Column:
        width = lit(0) if extra else length(octet)
        return lit([0, 1, 10, 100])[width] + pmod(
            F.hash(seed, index), lit([256, 9, 90, 155])[width]
        )

    return array_join(
        transform(split(value, r"\."), sample_octet).cast("array<string>"), "."
    )


def _generate_hex_address(value: Column, seed: Column, extra: int) -> Column:
    """Generate an IPv6 or MAC address, preserving the first group, which identifies the scope.

    Digit and letter positions are also preserved unless the format is saturated (`extra` > 0).
    """
    scope = substring_index(value, ":", 1)
    pools = {"[0-9a-f]": "".join(HEX_CHAR_POOLS.values())} if extra else HEX_CHAR_POOLS
    return concat(
        scope, _randomise_chars(substr(value, length(scope) + 1), seed, 0, pools)
    )


SURROGATE_GENERATORS = {
    "email": _make_suffix_preserving_generator(r"\.\p{L}+$"),
    "family_name": _make_suffix_preserving_generator(GENDERED_SUFFIX_PATTERN),
    "card": _generate_card_number,
    "iban": _generate_iban,
    "ip": _generate_ip_address,
    "ipv6": _generate_hex_address,
    "mac": _generate_hex_address,
}


def _generate_candidates(identities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate a candidate `surrogate` for each identity for the given attempt."""
    kind = col("kind")
    identity = col("identity")
    seed = col("seed")
    extra = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    by_kind = (
        when(kind == name, generate(identity, seed, extra))
        for name, generate in SURROGATE_GENERATORS.items()
    )
    seeded = identities.withColumn(
        "seed", once(_keyed_hash(key, kind, identity, lit(str(attempt))))
    )
    return seeded.select(
        kind,
        identity,
        coalesce(*by_kind, _randomise_chars(identity, seed, extra)).alias("surrogate"),
    )


def _assign_given_name_surrogates(
    spark: SparkSession, key: str, given_names: Mapping[str, str]
) -> DataFrame:
    """Map each given name to the next one in its pool, in a keyed cyclic order.

    This ensures that no name maps to itself or shares a surrogate with another.
    """
    rows = [
        (pool, name.lower())
        for pool, pool_names in given_names.items()
        for name in pool_names.split()
    ]
    pool_window = Window.partitionBy("pool").orderBy(_keyed_hash(key, col("identity")))
    next_name = coalesce(
        lead("identity").over(pool_window), first("identity").over(pool_window)
    )
    names_df = create_literal_df(spark, ["pool", "identity"], rows)
    return names_df.select(
        lit("given_name").alias("kind"), "identity", next_name.alias("surrogate")
    )


def assign_surrogates(
    identities: DataFrame, key: str, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Build the (`kind`, `identity`, `surrogate`) mapping for distinct identities and all known given names.

    When candidates collide, the smallest identity gets the surrogate and the others are retried.
    """
    pending = identities.filter(col("kind") != "given_name")
    assigned = _assign_given_name_surrogates(identities.sparkSession, key, given_names)
    real_values = identities.select("kind", col("identity").alias("surrogate"))
    collision_window = Window.partitionBy("kind", "surrogate")
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        # Reserve real and already assigned values under the empty identity, which sorts before all others.
        reserved = real_values.union(assigned.select("kind", "surrogate")).withColumn(
            "identity", lit("")
        )
        candidates = _generate_candidates(pending, key, attempt).unionByName(reserved)
        resolved = candidates.withColumn(
            "won", col("identity") == F.min("identity").over(collision_window)
        )
        results = materialise(resolved.filter(col("identity") != ""), "surrogates")
        assigned = assigned.union(results.filter("won").drop("won"))
        pending = results.filter("NOT won").select("kind", "identity")
    raise RuntimeError(
        f"Too few values of kind {pending.first()['kind']} are unused to give each its own surrogate"
    )


def _derive_key(identities: DataFrame) -> str:
    """Derive a key that can only be reproduced from the full set of identities."""
    key_parts = (
        bit_xor(xxhash64(_keyed_hash(str(salt), col("kind"), col("identity"))))
        for salt in range(4)
    )
    return ":".join(map(str, identities.agg(*key_parts).first()))


def _split_at_mentions(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Split each text into `mentions` and surrounding `gaps`, with a `row_id` and the other columns in `document`."""
    pattern = once(build_mention_pattern(text_or_empty(), names)).alias("pattern")
    with_pattern = documents.select(struct("*").alias("document"), pattern)
    return with_pattern.select(
        monotonically_increasing_id().alias("row_id"),
        regexp_extract_all("document.text", col("pattern"), 0).alias("mentions"),
        split("document.text", col("pattern")).alias("gaps"),
        col("document").withField("text", lit("")).alias("document"),
    )


def _explode_mentions(split_docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per mention with its `row_id`, index `at`, text, `kind`, `identity` and preceding gap length."""
    gap_lengths = transform(
        F.slice("gaps", 1, size("mentions")), lambda gap: length(gap)
    )
    pairs = arrays_zip(col("mentions").alias("mention"), gap_lengths.alias("gap_chars"))
    exploded = split_docs.select(
        "row_id", posexplode(pairs).alias("at", "pair")
    ).select("row_id", "at", "pair.*")
    exploded = exploded.withColumn(
        "kind", once(classify_mention(col("mention"), names))
    )
    return exploded.withColumn(
        "identity", normalise_mention(col("kind"), col("mention"))
    )


def _collect_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect the ordered `replacements` for each `row_id`, each with its text and its span in the output document."""
    text = format_like_mention(col("kind"), col("mention"), col("surrogate"))
    formatted = lookup(mentions, surrogates, ["identity", "kind"]).withColumn(
        "text", text
    )
    end = F.sum(col("gap_chars") + length("text")).over(
        Window.partitionBy("row_id").orderBy("at")
    )
    entry = struct((col("end") - length("text")).alias("start"), "end", "kind", "text")
    sorted_entries = sort_array(collect_list(entry)).alias("replacements")
    return formatted.withColumn("end", end).groupBy("row_id").agg(sorted_entries)


def _reassemble_documents(split_docs: DataFrame, spans_column: str) -> DataFrame:
    """Restore the original columns, rebuild the text by interleaving gaps and replacements, and add `spans_column`."""
    entries = coalesce("replacements", array())
    parts = zip_with(
        "gaps", entries, lambda gap, entry: concat_ws("", gap, entry["text"])
    )
    spans = transform(
        entries,
        lambda entry: struct(
            *(entry[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    result = struct(array_join(parts, "").alias("text"), spans.alias("spans"))
    documents = split_docs.select(
        once(col("document").withField(spans_column, result)).alias("row")
    ).select("row.*")
    return replace_text(documents, col(spans_column)["text"]).withColumn(
        spans_column, col(spans_column)["spans"]
    )


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    spans_column: str = "surrogates",
    given_names: Mapping[str, str] = GIVEN_NAMES,
) -> DataFrame:
    """Replace personal data with surrogates, recording each surrogate's kind, start and end in `spans_column`.

    Detects email, IP and MAC addresses; phone, card, IBAN and social security numbers; and names that follow a title
    or one of `given_names`. Given names are pooled by script and gender, and are permuted within each pool.
    The result is deterministic for a given key and corpus. If `key` is None, it is derived from all identities in the
    corpus. The key appears in query plans and the materialised intermediates contain real values, so treat both as
    being as sensitive as the input.

    All rows and columns are preserved, including duplicate rows, and ids are not used. Rows without mentions,
    including null and empty texts, pass through unchanged without a shuffle. An existing `spans_column` is
    overwritten. Empty input returns no rows.
    """
    names = flatten_name_pools(given_names)
    has_pii = has_personal_data(text_or_empty(), names)
    split_docs = materialise(
        _split_at_mentions(documents.filter(has_pii), names), "personal-data"
    )
    mentions = materialise(_explode_mentions(split_docs, names), "mentions")
    identities = materialise(
        mentions.select("kind", "identity").distinct(), "identities"
    )
    surrogates = assign_surrogates(
        identities, _derive_key(identities) if key is None else key, given_names
    )
    replaced = _reassemble_documents(
        split_docs.join(_collect_replacements(mentions, surrogates), "row_id", "left"),
        spans_column,
    )
    unchanged = documents.filter(~has_pii)
    return replaced.union(
        unchanged.withColumn(
            spans_column, array().cast(replaced.schema[spans_column].dataType)
        )
    )


def pseudonymise_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise every document in the corpus, using the key from the `SECRET_CONFIG_KEY` session config if set."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(
        documents, spark.conf.get(SECRET_CONFIG_KEY, None)
    ).select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        format_spans(col("surrogates")).alias("spans"),
    )
