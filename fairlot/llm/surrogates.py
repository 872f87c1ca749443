"""Pseudonymize PII with synthetic values of the same type, using built-in Spark functions.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash of its value. Letters keep their script,
numbers keep their length and valid check digits, and names keep their gender. A surrogate that collides with a real
value in the corpus or with another entity's surrogate is regenerated. As a result, all mentions of an entity stay
consistent across documents and formats, and distinct entities stay distinct.
"""

import hashlib
import hmac
import json
from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
)

from fairlot.functions.binding import let
from fairlot.llm import entities
from fairlot.llm.columns import digest, pack_columns, unpack_columns
from fairlot.llm.entities import (
    GIVEN_NAME,
    LEARNED_NAMES,
    SURNAME,
    switch_on_kind,
    find_all_matches,
)
from fairlot.llm.names import (
    ALPHABETS,
    GENDER_ENDINGS,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    SYLLABLES,
)
from fairlot.llm.people import find_mentions
from fairlot.operators.keys import first_per_key, join_lookup, exclude_existing_keys
from fairlot.workspace import materialize, materialize_with_metrics

# This many collisions suggest that a format has few unused values left. Each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 6

_ENTITY_KEY = ["kind", "value"]


def keyed_hash(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = (
        hashlib.sha256(key.encode()).digest().ljust(hashlib.sha256().block_size, b"\0")
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _given_name_permutation(key: str) -> Column:
    """Map each given name to the next in its list, in keyed-hash order. The map is one-to-one with no fixed points."""
    permutation = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        permutation |= zip(shuffled, shuffled[1:] + shuffled[:1], strict=True)
    return from_json(lit(json.dumps(permutation)), "map<string, string>")


def _split_characters(text: Column) -> Column:
    return find_all_matches(text, "(?s).")


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a random one of the same character class and case."""

    def randomize_char(char: Column, index: Column) -> Column:
        lowercase = lower(char)
        alphabet_cases = (
            when(lowercase.rlike(pattern), letters)
            for pattern, letters in ALPHABETS.items()
        )
        alphabet = coalesce(
            when(is_hex & lowercase.rlike("[a-f]"), "abcdef"), *alphabet_cases, char
        )
        replacement = let(
            alphabet,
            lambda chars: chars.substr(
                pmod(F.hash(seed, index), F.length(chars)) + 1, lit(1)
            ),
        )
        return when(lowercase == char, replacement).otherwise(upper(replacement))

    return array_join(transform(_split_characters(text), randomize_char), "")


def _switch_on_script(word: Column, cases: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(word.rlike(rf"^\p{{Is{script}}}"), case)
            for script, case in cases.items()
        )
    )


def _pronounceable_template(word: Column, length: Column) -> Column:
    """Alternate vowels and consonants in the word's script, ending in a consonant. Unsupported scripts pass through."""
    syllable = _switch_on_script(
        word, {script: lit(letters) for script, letters in SYLLABLES.items()}
    )
    return coalesce(right(repeat(syllable, length), length), word)


def _generate_given_name(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a stem plus a suffix matching the name's script and gender. Repeated collisions add a syllable."""
    suffixes_by_script = {
        script: switch_on_kind(
            kind,
            {
                name_kind: lit(suffixes.split())
                for name_kind, suffixes in zip(LEARNED_NAMES, suffix_lists)
            },
            lit(None),
        )
        for script, suffix_lists in GIVEN_NAME_ENDINGS.items()
    }
    suffix = let(
        _switch_on_script(value, suffixes_by_script),
        lambda choices: get(choices, pmod(F.hash(seed), size(choices))),
    )
    stem = _pronounceable_template(
        value, 3 + 2 * (attempt / FORMAT_PRESERVING_ATTEMPTS).cast("int")
    )
    return concat_ws("", _randomize_characters(stem, seed, lit(False)), suffix)


def _generate_ip_address(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address with the same octet lengths. Repeated collisions fall back to any IPv4, then IPv6."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        n_digits = when(
            attempt < FORMAT_PRESERVING_ATTEMPTS, F.length(octet)
        ).otherwise(0)
        range_start = lit([0, 0, 10, 100])[n_digits]
        range_size = lit([256, 10, 90, 156])[n_digits]
        return (range_start + pmod(F.hash(seed, index), range_size)).cast("string")

    ipv6 = concat_ws(
        ":", lit("2001:db8"), F.slice(find_all_matches(seed, "...."), 1, 6)
    )
    ipv4 = array_join(transform(split(value, r"\."), randomize_octet), ".")
    return when(attempt < 2 * FORMAT_PRESERVING_ATTEMPTS, ipv4).otherwise(ipv6)


def _generate_street_address(value: Column, seed: Column) -> Column:
    """Randomize the street name and house number, preserving the street type keyword."""

    def randomize_part(part: Column, index: Column) -> Column:
        return _randomize_characters(part, concat_ws(":", seed, index), lit(False))

    parts = transform(split(value, entities.STREET_KEYWORD_PATTERN), randomize_part)
    return regexp_replace(
        entities.concat_interleaved(
            parts, find_all_matches(value, entities.STREET_KEYWORD_PATTERN)
        ),
        r"(?<!\d)0",
        "1",
    )


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return when(product > 9, product - 9).otherwise(product)

    total = aggregate(
        transform(_split_characters(reverse(number)), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(number, pmod(-total, 10).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_surrogate(key: str) -> Column:
    """Generate a candidate surrogate from the ``kind``, ``value`` and ``attempt`` columns."""
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    # Groups 1 and 3 capture the parts to preserve: card network, IBAN country, top-level domain or gendered suffix.
    split_patterns = {
        "card": r"^(\d)(\d+)\d()$",
        "iban": r"^([A-Z]{2})\d\d(.+)()$",
        "email": r"^()(.+)(\.[^.]+)$",
        SURNAME: f"^()(..+?)({'|'.join(GENDER_ENDINGS)}|)$",
    }
    split_pattern = switch_on_kind(
        kind,
        {name: lit(pattern) for name, pattern in split_patterns.items()},
        lit(r"(?s)^()(.+)()"),
    )
    prefix, body, suffix = (
        regexp_extract_all(value, split_pattern, group)[0] for group in (1, 2, 3)
    )
    padding = repeat(
        regexp_extract(body, r"[\p{L}\p{N}]", 0),
        attempt - FORMAT_PRESERVING_ATTEMPTS + 1,
    )
    is_hexadecimal = kind.isin("secret", "ipv6") & ~value.rlike(r"[\p{L}&&\P{XDigit}]")

    def assemble_value(new_body: Column) -> Column:
        with_check_digits = {
            "card": _with_luhn_digit(concat(prefix, new_body)),
            "iban": _with_iban_digits(prefix, new_body),
        }
        return switch_on_kind(kind, with_check_digits, concat(prefix, new_body, suffix))

    def generate_from_seed(seed: Column) -> Column:
        template = let(
            concat(padding, body),
            lambda padded: switch_on_kind(
                kind,
                {SURNAME: _pronounceable_template(padded, F.length(padded))},
                padded,
            ),
        )
        new_body = let(
            is_hexadecimal, lambda is_hex: _randomize_characters(template, seed, is_hex)
        )
        special_cases = {
            GIVEN_NAME: _given_name_permutation(key)[value],
            "ipv4": _generate_ip_address(value, seed, attempt),
            "street": _generate_street_address(concat(padding, value), seed),
        }
        synthetic_name = _generate_given_name(
            kind, concat(padding, value), seed, attempt
        )
        return when(kind.isin(*LEARNED_NAMES), synthetic_name).otherwise(
            switch_on_kind(kind, special_cases, let(new_body, assemble_value))
        )

    return let(
        keyed_hash(key, concat_ws(":", kind, attempt, value)), generate_from_seed
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that is not a real value of that kind.

    When candidates collide, the entity with the smallest value keeps the surrogate. Names in ``GIVEN_NAMES`` may map to
    real values: they are permuted within their list, because the corpus could exhaust any list of real names.
    """
    pending, pending_metrics = materialize_with_metrics(
        mentions.select(_ENTITY_KEY).distinct(), n=F.count("*")
    )
    # All synthetic names share one namespace for collision checks.
    namespace = when(col("kind").isin(*LEARNED_NAMES), SURNAME).otherwise(col("kind"))
    collision_key = struct(namespace.alias("pool"), "surrogate").alias("claim")
    reserved = (
        pending.filter(col("kind") != GIVEN_NAME)
        .toDF("kind", "surrogate")
        .select(collision_key)
    )
    collides_with_given_name = (namespace == SURNAME) & isnotnull(
        _given_name_permutation(key)[col("surrogate")]
    )
    surrogate = _generate_surrogate(key)
    n_pending = pending_metrics["n"]
    assigned_batches = []
    for attempt in count():
        candidates = pending.withColumn("attempt", lit(attempt)).select(
            *_ENTITY_KEY, surrogate.alias("surrogate")
        )
        available = exclude_existing_keys(
            candidates.select("*", collision_key), reserved, "claim"
        ).filter(~collides_with_given_name)
        assigned = first_per_key(available, ["claim"], ["value"]).drop("claim")
        assigned, assigned_metrics = materialize_with_metrics(assigned, n=F.count("*"))
        assigned_batches.append(assigned)
        n_pending -= assigned_metrics["n"]
        if not n_pending:
            break
        pending = materialize(pending.join(assigned, _ENTITY_KEY, "left_anti"))
        reserved = reserved.union(assigned.select(collision_key))
    return reduce(DataFrame.union, assigned_batches)


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Replace PII in ``docs`` with surrogates, adding each document's ``n_entities`` and sorted ``entity_kinds``.

    See ``entities`` and ``people`` for what is detected. Once a person is named in a text, each word of the name is
    replaced throughout that text, including in uppercase but not in lowercase, where it may be an ordinary word. Anyone
    who knows ``key`` or can read the job's query plans can test guesses of the original values.

    Texts are processed in full regardless of length. Null, empty and PII-free texts are unchanged. No id column is
    required: every row is preserved, and identical texts get identical output. Existing ``n_entities`` and
    ``entity_kinds`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    packed = pack_columns(docs, text=col(text_col), digest=digest(col(text_col)))
    kind, mention = col("kind"), col("mention")
    mentions = materialize(
        find_mentions(packed.select("digest", "text"))
        .withColumn("label", entities.extract_label(kind, mention))
        .withColumn("spelling", substr(mention, F.length("label") + 1))
        .withColumn("value", entities.normalize_entity_value(kind, col("spelling")))
    )
    replacement = concat(
        "label", entities.apply_original_format(kind, col("surrogate"), col("spelling"))
    )
    mentions_by_text = join_lookup(
        mentions, assign_surrogates(mentions, key), _ENTITY_KEY
    ).groupBy("digest")
    edits = mentions_by_text.agg(
        map_from_entries(collect_list(struct(mention, replacement))).alias("edits"),
        size(collect_set(struct(*_ENTITY_KEY))).alias("n_entities"),
        sort_array(
            collect_set(when(kind.isin(*LEARNED_NAMES), GIVEN_NAME).otherwise(kind))
        ).alias("kinds"),
    )
    pseudonymized_text = entities.replace_mentions(col("text"), col("edits"))
    return unpack_columns(
        join_lookup(packed, edits, ["digest"]),
        **{
            text_col: when(isnotnull("edits"), pseudonymized_text).otherwise(
                col("text")
            )
        },
        n_entities=coalesce("n_entities", lit(0)),
        entity_kinds=coalesce("kinds", array()),
    )
