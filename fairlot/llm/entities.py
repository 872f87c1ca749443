"""Column expressions for regex-based detection of PII and credentials.

A mention is the raw matched text. An entity is a kind and a normalized value, shared by all formatting variants.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from fairlot.functions.binding import let
from fairlot.llm.names import (
    ARABIC_TITLES,
    FULL_TITLES,
    GIVEN_NAMES,
    HAN_SURNAMES,
    HAN_TITLES,
    PLACE_WORDS,
    SHORT_TITLES,
    STREET_PARTICLES,
    STREET_WORDS,
)

GIVEN_NAME, SURNAME = "given_name", "surname"
# Kinds for given names that are missing from the built-in lists and that ``people`` learns from the corpus.
LEARNED_NAMES = FEMALE_NAME, MALE_NAME, NEUTRAL_NAME = (
    "female_name",
    "male_name",
    "neutral_name",
)


def any_of(words: Iterable[str]) -> str:
    """Build a regex alternation of the given words, without escaping them."""
    return f"(?:{'|'.join(words)})"


class EntityFormat(NamedTuple):
    """The regex for an entity kind, plus a ``label`` regex for any prefix that is not part of the value."""

    pattern: str
    label: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|[sr]k_live_)"
_SECRET_ASSIGNMENT = (
    r"""(?:(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?|Bearer )"""
)
_SECRET_CHAR = r"""[^\s"',;]"""
START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
NAME_WORD = r"(?:\p{Lu}\p{Ll}++){1,3}"

_STREET = {language: any_of(words) for language, words in STREET_WORDS.items()}
_PARTICLE = any_of(STREET_PARTICLES)
_STREET_NAME = f"{NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
_HOUSE = r"\d{1,5}+[A-Za-z]?"
_STREET_ADDRESSES = (
    f"{_HOUSE} {_STREET_NAME} {_STREET['English']}",
    rf"\p{{Lu}}\p{{Ll}}{{4,}}+(?<={_STREET['German']}) {_HOUSE}",
    f"{_HOUSE},? {_STREET['French']} (?:{_PARTICLE} ){{0,2}}{_STREET_NAME}",
    f"{_STREET['Spanish']} (?:{_PARTICLE} ){{0,2}}{_STREET_NAME},? {_HOUSE}",
)
# Generic parts of a street address (street types and particles) that do not identify a location.
STREET_KEYWORD_PATTERN = (
    f"(?:{_STREET['German']}|{START}(?:{'|'.join(_STREET.values())}|{_PARTICLE})){END}"
)

# Order matters: if two patterns match at the same position, the first takes precedence.
ENTITY_FORMATS = {
    # A secret must contain a digit or be longer than a typical word.
    "secret": EntityFormat(
        rf"{_SECRET_ASSIGNMENT}(?={_SECRET_CHAR}{{0,31}}\d|{_SECRET_CHAR}{{32}}){_SECRET_CHAR}{{6,}}+",
        _SECRET_ASSIGNMENT,
    ),
    "email": EntityFormat(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "access_key": EntityFormat(rf"{_KEY_PREFIX}\p{{Alnum}}{{16,}}+", label=_KEY_PREFIX),
    "iban": EntityFormat(
        r"[A-Z]{2}\d{2}(?=(?: ?[A-Z\d]{4}){0,2} ?\d{4})(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?<=\d[A-Z]{0,3})"
    ),
    "card": EntityFormat(
        r"(?<!\d\.)(?:\d{16}|[3-6]\d{3}(?:[ -]\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})"
    ),
    "ssn": EntityFormat(r"\d{3}-\d{2}-\d{4}"),
    "ipv4": EntityFormat(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": EntityFormat(
        rf"(?=[\p{{XDigit}}:]{{0,9}}\d)(?:{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})"
    ),
    "phone": EntityFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:\)?[ .-]?\(?\d){7,14}|0\d(?:[ .-]\d\d){4}",
        label=r"(?:\+\d{1,3}(?!\d)|\+\d)?",
    ),
    "street": EntityFormat("|".join(_STREET_ADDRESSES)),
}
# Kinds normalized by stripping separators, and kinds normalized by lowercasing.
KINDS_WITH_SEPARATORS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", GIVEN_NAME, SURNAME, *LEARNED_NAMES)

# In scripts without spaces, words can directly adjoin a number, so the boundary check uses only these characters.
_ALPHANUMERIC_CHAR = r"[\p{Lu}\p{Ll}\p{N}]"
_ANY_ENTITY_PATTERN = f"(?<!{_ALPHANUMERIC_CHAR})(?:{'|'.join(fmt.pattern for fmt in ENTITY_FORMATS.values())})(?!{_ALPHANUMERIC_CHAR})"
_GIVEN_NAME_PATTERN = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
)
_TITLE_PATTERN = f"(?:{'|'.join(SHORT_TITLES + FULL_TITLES)})"
_TITLE_PREFIX = rf"(?:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(FULL_TITLES)}) "
_NAME_PART = rf"(?:\p{{Lu}}(?:\. |['’]))*+{NAME_WORD}{END}"
_PLACE_PATTERN = f"(?:{'|'.join(PLACE_WORDS)}){END}"
NEXT_NAME_PART = f"[ -](?!{_PLACE_PATTERN}){_NAME_PART}"
# The cheap lookahead rejects almost every position before the title and name alternations are tried.
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.?[ -]\p{{Lu}}){START}"
    rf"(?:(?:{_TITLE_PREFIX}){{1,3}}|{_GIVEN_NAME_PATTERN}[ -]){_NAME_PART}(?:{NEXT_NAME_PART})*+"
)
_ARABIC, _HAN = r"[ء-ْ]", r"[一-鿿]"
_UNCASED_SCRIPT_CHAR = f"[{_ARABIC}{_HAN}]"
_ARABIC_GIVEN_NAME_PATTERN = (
    f"{any_of(GIVEN_NAMES['Arabic', 'female'] + GIVEN_NAMES['Arabic', 'male'])}{END}"
)
# An Arabic given name may be followed by patronymics and a family name starting with the definite article.
_UNCASED_PERSON_PATTERN = (
    f"{any_of(HAN_SURNAMES)}{_HAN}{{0,2}}?(?={any_of(HAN_TITLES)})|"
    f"{START}(?:{_ARABIC_GIVEN_NAME_PATTERN}|(?<={any_of(ARABIC_TITLES)} )(?!ال){_ARABIC}{{2,}}+)"
    f"(?: {_ARABIC_GIVEN_NAME_PATTERN})*+(?: ال{_ARABIC}++)?"
)
_UPPERCASE_WORD_PATTERN = rf"{START}\p{{Lu}}{{2,}}+{END}"
_WHOLE_WORD_REPLACEMENT = f"{START}$0{END}".replace("\\", r"\\")
# Replacement candidates: any entity match, plus any capitalised word, since it may repeat part of a name.
REPLACEABLE_PATTERN = (
    f"{_ANY_ENTITY_PATTERN}|{START}{NAME_WORD}{END}|{_UPPERCASE_WORD_PATTERN}"
)


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def extract_mentions(text: Column) -> Column:
    """Extract distinct mentions. Person names, detected by a title or known given name, yield one mention per word."""
    # Prefilter: every entity format contains one of these, and checking for them is much cheaper than the full regex.
    may_contain_entities = (
        text.rlike("[0-9@_=:]")
        | text.contains("AKIA")
        | text.contains("ASIA")
        | text.contains("Bearer")
    )
    entity_matches = when(
        may_contain_entities, find_all_matches(text, _ANY_ENTITY_PATTERN)
    ).otherwise(array())
    name_words = find_all_matches(
        array_join(find_all_matches(text, _PERSON_PATTERN), " "),
        f"{START}(?!{_TITLE_PATTERN}{END}){NAME_WORD}",
    )

    def add_uppercase_variants(words: Column) -> Column:
        uppercase_words = array_intersect(
            transform(words, lambda word: upper(word)),
            find_all_matches(text, _UPPERCASE_WORD_PATTERN),
        )
        return when(size(words) > 0, concat(words, uppercase_words)).otherwise(words)

    uncased_names = find_all_matches(
        array_join(find_all_matches(text, _UNCASED_PERSON_PATTERN), " "), r"\S{2,}"
    )
    uncased_names = when(text.rlike(_UNCASED_SCRIPT_CHAR), uncased_names).otherwise(
        array()
    )
    return array_distinct(
        concat(entity_matches, let(name_words, add_uppercase_variants), uncased_names)
    )


def classify_mention(mention: Column) -> Column:
    """Return the mention's kind: an ``ENTITY_FORMATS`` key, ``GIVEN_NAME`` for a known given name, else ``SURNAME``."""
    patterns = {kind: fmt.pattern for kind, fmt in ENTITY_FORMATS.items()} | {
        GIVEN_NAME: f"(?iu){_GIVEN_NAME_PATTERN}"
    }
    kinds = (
        when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in patterns.items()
    )
    return coalesce(*kinds, lit(SURNAME))


def switch_on_kind(
    kind: Column, cases: Mapping[str, Column], default: Column
) -> Column:
    """Select the expression in ``cases`` for the given kind, falling back to ``default``."""
    return coalesce(
        *(when(kind == name, case) for name, case in cases.items()), default
    )


def extract_label(kind: Column, mention: Column) -> Column:
    """Extract the prefix to preserve when replacing a mention, such as a country code or ``password=``."""
    labels = {
        name: regexp_extract(mention, f"^{fmt.label}", 0)
        for name, fmt in ENTITY_FORMATS.items()
        if fmt.label
    }
    return switch_on_kind(kind, labels, lit(""))


def normalize_entity_value(kind: Column, raw_value: Column) -> Column:
    """Strip separators or lowercase, depending on the kind. ``raw_value`` is the mention without its label."""
    stripped = regexp_replace(raw_value, r"\P{Alnum}", "")
    return (
        when(kind.isin(*KINDS_WITH_SEPARATORS), stripped)
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(raw_value))
        .otherwise(raw_value)
    )


def concat_interleaved(left: Column, right: Column) -> Column:
    """Interleave two string arrays and concatenate the result."""
    return array_join(zip_with(left, right, lambda x, y: concat_ws("", x, y)), "")


def apply_original_format(kind: Column, value: Column, original: Column) -> Column:
    """Format ``value`` with the separators and case of ``original``; the inverse of ``normalize_entity_value``."""
    return (
        when(
            kind.isin(*KINDS_WITH_SEPARATORS),
            concat_interleaved(
                split(original, r"\p{Alnum}"), find_all_matches(value, ".")
            ),
        )
        .when(~kind.isin(*CASE_INSENSITIVE_KINDS), value)
        .when(~original.rlike(r"\p{Ll}"), upper(value))
        .when(
            original.rlike(r"^\p{Lu}"),
            concat(upper(substring(value, 1, 1)), substr(value, lit(2))),
        )
        .otherwise(value)
    )


def replace_mentions(text: Column, replacements: Column) -> Column:
    """Replace mentions using the ``replacements`` map, in a single pass so that replacements never cascade."""

    def replace_matches(text: Column, pattern: Column) -> Column:
        replaced = transform(
            regexp_extract_all(text, pattern, 0),
            lambda match: coalesce(replacements[match], match),
        )
        return concat_interleaved(split(text, pattern), replaced)

    def replace_including_uncased(names: Column) -> Column:
        # Uncased names can't be found by capitalisation, so match them literally, each ordered before its prefixes.
        alternation = array_join(sort_array(names, asc=False), "|")
        row_pattern = concat(
            lit(f"{REPLACEABLE_PATTERN}|"),
            regexp_replace(alternation, f"{_ARABIC}+", _WHOLE_WORD_REPLACEMENT),
        )
        return when(size(names) > 0, replace_matches(text, row_pattern)).otherwise(
            replace_matches(text, lit(REPLACEABLE_PATTERN))
        )

    return let(
        F.filter(
            map_keys(replacements),
            lambda mention: mention.rlike(rf"\A{_UNCASED_SCRIPT_CHAR}+\z"),
        ),
        replace_including_uncased,
    )
