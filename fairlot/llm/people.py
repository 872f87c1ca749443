"""Infer from a corpus which capitalized words are given names, and their gender, using only joins.

Every sequence of capitalized words is a name candidate, and its context votes on its first word. A title, an intro
phrase or a speech verb votes for a person. An article or a preposition of place votes against, as does each text that
contains the word in lowercase. If the person votes win, every candidate starting with that word is treated as a name,
even in texts with no context cues of their own. Titles vote on gender in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from fairlot.functions.binding import let
from fairlot.llm import names
from fairlot.llm.entities import (
    END,
    FEMALE_NAME,
    NEXT_NAME_PART,
    MALE_NAME,
    NAME_WORD,
    NEUTRAL_NAME,
    START,
    SURNAME,
    any_of,
    classify_mention,
    find_all_matches,
    extract_mentions,
)
from fairlot.operators.keys import Lookup
from fairlot.workspace import materialize

# This cheap lookahead fails at almost every position, which avoids matching the word lists there.
_TWO_CAPITALIZED_WORDS = rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}}){START}"
_TITLES = names.SHORT_TITLES + names.FULL_TITLES
_NAME_CANDIDATE_PATTERN = f"(?!{any_of(_TITLES + names.SENTENCE_OPENERS)}{END}){NAME_WORD}(?:{NEXT_NAME_PART})++"
_SUBJECT = r"(?:\p{Lu}\p{Ll}{0,20}|he|she|we|they)"
# Patterns that precede a name candidate, keyed by the vote they cast.
_LEFT_CONTEXT_PATTERNS = {
    "female": rf"{any_of(names.FEMALE_TITLES)}\.?",
    "male": rf"{any_of(names.MALE_TITLES)}\.?",
    "person": rf"{any_of(_TITLES)}\.?|(?iu:{any_of(names.NAME_INTRO_PHRASES)})|{_SUBJECT} {any_of(names.INTERACTION_VERBS)}",
    "thing": f"(?i:{any_of(names.NON_PERSON_CUES)})",
}


def _tag_with_vote(matches: Column, vote: str) -> Column:
    return transform(
        matches, lambda match: struct(match.alias("piece"), lit(vote).alias("vote"))
    )


def _extract_name_candidates(text: Column) -> Column:
    """Extract each name candidate as a ``piece``, once with the ``vote`` "none" and once per context vote it gets."""

    def with_votes(matches: Column) -> Column:
        candidates = transform(
            matches, lambda match: regexp_extract(match, _NAME_CANDIDATE_PATTERN, 0)
        )
        followed_by_verb = F.filter(
            candidates, lambda candidate, i: candidate != matches[i]
        )
        left_context_votes = (
            _tag_with_vote(
                find_all_matches(
                    text,
                    f"{_TWO_CAPITALIZED_WORDS}(?<={START}(?:{left_context}) ){_NAME_CANDIDATE_PATTERN}",
                ),
                vote,
            )
            for vote, left_context in _LEFT_CONTEXT_PATTERNS.items()
        )
        tagged = concat(
            _tag_with_vote(candidates, "none"),
            _tag_with_vote(followed_by_verb, "person"),
            *left_context_votes,
        )
        return when(size(matches) > 0, tagged).otherwise(array())

    return let(
        find_all_matches(
            text,
            f"{_TWO_CAPITALIZED_WORDS}{_NAME_CANDIDATE_PATTERN}(?: {any_of(names.PERSON_VERBS)}{END})?",
        ),
        with_votes,
    )


def _infer_given_names(candidates: DataFrame, texts: DataFrame) -> Lookup | None:
    """Build a lookup from ``word`` to its name ``kind`` and whether its person votes win (``prevail``).

    Returns None if no word has a person vote.
    """
    votes = candidates.groupBy("word").agg(
        *(count_if(col("vote") == vote).alias(vote) for vote in _LEFT_CONTEXT_PATTERNS)
    )
    votes = Lookup.measured(votes.filter("person > 0"))
    if votes.entries.isEmpty():
        return None
    lowercase_words = array_distinct(
        find_all_matches(
            col("text"), rf"{START}\p{{Ll}}{{2,}}+(?![\p{{L}}\p{{N}}@]|\.\p{{Ll}})"
        )
    )
    person_votes = Lookup(votes.entries.select("word", "person"), votes.small)
    lowercase_usage = texts.select(explode(lowercase_words).alias("word"))
    lowercase_usage = (
        person_votes.attach(lowercase_usage, ["word"])
        .filter("person > 0")
        .groupBy("word")
        .agg(count("*").alias("plain"))
    )
    female_margin = col("female") - col("male")
    kind = (
        when(female_margin > 0, FEMALE_NAME)
        .when(female_margin < 0, MALE_NAME)
        .otherwise(NEUTRAL_NAME)
    )
    classified = votes.entries.join(lowercase_usage, "word", "left").withColumn(
        "prevail", expr("person > thing + nvl(plain, 0)")
    )
    return Lookup.measured(
        classified.filter("prevail OR female != male").select(
            "word", kind.alias("kind"), "prevail"
        )
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return each distinct PII ``mention`` per text and its ``kind``, given rows of ``digest`` and ``text``.

    Includes pattern-matched mentions and the words of names inferred from the corpus, both as written and uppercased.
    """
    text = col("text")
    extracted = texts.select(
        "digest",
        inline(
            concat(
                _tag_with_vote(extract_mentions(text), "certain"),
                _extract_name_candidates(text),
            )
        ),
    )
    extracted = materialize(extracted.distinct())
    mentions = extracted.filter("vote = 'certain'").select(
        "digest", col("piece").alias("mention")
    )
    candidates = extracted.filter("vote != 'certain'").withColumn(
        "word", lower(substring_index("piece", " ", 1))
    )
    given_names = _infer_given_names(candidates, texts)
    pattern_kind = classify_mention(col("mention"))
    if given_names is None:
        return mentions.withColumn("kind", pattern_kind)

    person_names = given_names.attach(
        candidates.filter("vote = 'none'"), ["word"]
    ).filter("prevail")
    name_parts = person_names.select(
        "digest",
        explode(find_all_matches(col("piece"), f"{START}{NAME_WORD}")).alias("part"),
    )
    mentions = mentions.union(
        name_parts.select("digest", explode(array("part", upper("part"))))
    ).distinct()
    mentions = given_names.attach(
        mentions.withColumns({"word": lower("mention"), "by_form": pattern_kind}),
        ["word"],
    )
    inferred_kind = when(col("by_form") == SURNAME, col("kind"))
    return mentions.select(
        "digest", "mention", coalesce(inferred_kind, "by_form").alias("kind")
    )
