"""Synthetic examples for training the PII tagger on unlabelled corpora.

Synthetic names, places and credentials are inserted into documents sampled from the corpus. The
tagger learns cues from the inserted sentences and uses the remaining text as negative examples.
All inserted content comes from a seeded random generator.
"""

from __future__ import annotations

import re
import string
from itertools import pairwise
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.llm.frames import hash_sample
from storeferry.llm.pii import Example
from storeferry.llm.pii_patterns import Span

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """
    James John Robert Michael David William Richard Thomas Daniel Mary Patricia Jennifer Linda
    Elizabeth Susan Sarah Jane Emily Alice Hans Peter Klaus Jürgen Stefan Ursula Monika Sabine Anna
    Jean Pierre Michel Philippe Marie Nathalie Isabelle Sophie José Antonio Juan Carlos Manuel
    María Maria Carmen Laura
""".split()

# Pipe-delimited templates that introduce a person, name a non-person entity or contain a secret.
_PERSON_TEMPLATES = """
    Mr. | Mr | Mrs. | Ms. | Dr. | Dr. | Prof. | my name is | My name is | Dear | Kind regards,
    Name: | Patient: | written by | Herr | Frau | ich heiße | Mein Name ist | Monsieur | Madame
    Mme | je m'appelle | señor | señora | Sr. | Sra. | me llamo
"""
_NON_PERSON_TEMPLATES = """
    {place} | {place} {other} | {other} {place} | {other} {other} {place} | {place} {place} {place}
    {place} Street | {place} Inc. | New {place} | the {other} {place} | in {place} | Title: {place}
    the {acronym} {other} {other} {other} | {other} {other} {other} {other} | {acronym} {acronym}
    das {place} | à {place} | width=120px | mode = "fast" | commit {code} | sha256={code} | {code}
    Version: v2beta | the password | the token | Note: see | {acronym} | {acronym} | {place:upper}
"""
_SECRET_TEMPLATES = """
    password={secret} | Password: {secret} | passwd = "{secret}" | token = "{secret}"
    token={secret} | api_key={secret} | API key: {secret} | secret = '{secret}'
    "secret": "{secret}" | Bearer {secret} | Passwort: {secret} | mot de passe : {secret}
    contraseña: {secret} | {access_key} | {access_key}
"""

# Cues after which even a lowercase word is a name, and hard negatives that contain no name.
_PLAIN_PERSON_TEMPLATES = """
    my name is | my name is | My name is | mr. | mr | mrs. | dr. | Dr. | prof. | ich heiße
    mein name ist | je m'appelle | me llamo
"""
_HARD_NEGATIVE_TEMPLATES = """
    Dear {word} | dear {word} | written by {word} | Herr {word} | Frau {word} | monsieur {word}
    madame {word} | señor {word} | señora {word} | it is {word} | {word} is {word} | Note: {word}
    {word} ist {word} | {word}: {word} | my name is not | my name is on | the dr. said
"""

# Sentence openings and endings are shared by all phrases, so they carry no label signal.
_OPENINGS = """
    | | | | Yesterday | Later, | We wrote to | I met | That is why | Please contact | We know that
    It was | Nobody had heard of | Gestern kam | Das hat | Selon | On parle de | Vino | Nadie conoce
"""
_ENDINGS = (
    ".",
    ",",
    "!",
    "",
    "'s turn.",
    " came first.",
    " was there.",
    " and others.",
    " today.",
)
_ENDINGS += (
    " is known.",
    " has left.",
    " war bekannt.",
    " est absent.",
    " llamó ayer.",
)

_ACCESS_KEY_PREFIX = "AKIA"
_CASES = {"upper": str.upper, "lower": str.lower}
_FIELD_KINDS = {
    "first": "name",
    "last": "name",
    "secret": "secret",
    "access_key": "secret",
}


def generate_synthetic_examples(
    docs: DataFrame,
    examples: int = 1400,
    sample_size: int = 200,
    max_bytes: int = 2000,
    seed: int = 0,
) -> list[Example]:
    """Generate labelled texts, using up to ``sample_size`` documents of at most ``max_bytes`` each.

    The remaining examples contain only synthetic sentences, so even an empty corpus yields a
    working tagger.
    """
    short_df = docs.select("text").where(F.octet_length("text").between(1, max_bytes))
    sample_df = hash_sample(short_df, sample_size, docs.count(), F.lit(seed), "text")
    backgrounds = [row.text for row in sample_df.collect() if not _has_cue(row.text)]
    backgrounds += [""] * (examples - len(backgrounds))
    rng = Random(seed)
    return [_generate_example(background, rng) for background in backgrounds]


def _has_cue(text: str) -> bool:
    """Check for cues that may indicate real PII, which must not be used as a negative example."""
    cues = [
        option.partition("{")[0]
        for option in _parse_options(_PERSON_TEMPLATES)
        + _parse_options(_SECRET_TEMPLATES)
    ]
    return any(cue in text for cue in (*cues, *_GIVEN_NAMES, _ACCESS_KEY_PREFIX) if cue)


def _generate_example(background: str, rng: Random) -> Example:
    values = {name: _generate_word(rng) for name in ("first", "last", "place")}
    phrases = [_choose_option(_NON_PERSON_TEMPLATES, rng) for _ in range(3)] + [
        "{place}"
    ] * rng.randrange(3)
    phrases += [_choose_option(_SECRET_TEMPLATES, rng)] * rng.randrange(2)
    phrases += [_choose_option(_HARD_NEGATIVE_TEMPLATES, rng)] * rng.randrange(2)
    name_variants = ["{last}", "{last:upper}", "{last:lower}"]
    weights = [9, 1, 2]
    if rng.random() < 0.25:
        values["first"], weights = rng.choice(_GIVEN_NAMES), [1, 0, 9]
        cue = _choose_option(_PLAIN_PERSON_TEMPLATES, rng)
        full_name = "{first:lower} {last:lower}"
        phrases.append(
            rng.choice([f"{cue} {{last:lower}}", f"{cue} {full_name}", full_name])
        )
    elif rng.random() < 0.5:
        values["first"] = rng.choice(_GIVEN_NAMES)
        phrases.append("{first} {last}")
    else:
        phrases.append(
            _choose_option(_PERSON_TEMPLATES, rng)
            + rng.choice([" {last}", " {first} {last}"])
        )
    phrases += rng.choices(name_variants, weights, k=rng.randrange(4))

    sentences = [_wrap_in_sentence(phrase, rng) for phrase in phrases]
    words = background.split(" ")
    insert_positions = sorted(rng.randint(0, len(words)) for _ in sentences)
    rng.shuffle(sentences)

    text, spans = "", []
    for sentence, (start, end) in zip(sentences, pairwise([0, *insert_positions])):
        text += "".join(f"{word} " for word in words[start:end] if word)
        for literal, field, format_spec, _ in string.Formatter().parse(
            sentence.strip()
        ):
            text += literal
            value = values.get(field) or _generate_field_value(field, rng)
            if field in _FIELD_KINDS:
                spans.append(
                    Span(_FIELD_KINDS[field], len(text), len(text) + len(value))
                )
            text += _CASES[format_spec](value) if format_spec else value
        text += rng.choice("  \n")
    return text + " ".join(words[insert_positions[-1] :]), spans


def _wrap_in_sentence(phrase: str, rng: Random) -> str:
    """Wrap a phrase in known or random words with equal probability, so only its cues matter."""
    before, after = (_generate_word(rng).lower() for _ in range(2))
    opening = rng.choice([_choose_option(_OPENINGS, rng), before, f"{before}."])
    return f"{opening} {phrase}{rng.choice([rng.choice(_ENDINGS), f' {after}'])}"


def _parse_options(options: str) -> list[str]:
    return [option.strip() for option in re.split(r"[|\n]", options.strip())]


def _choose_option(options: str, rng: Random) -> str:
    return rng.choice(_parse_options(options))


def _generate_field_value(field: str | None, rng: Random) -> str:
    hex_digits = string.hexdigits[:16]
    length = rng.randint(8, 40)
    match field:
        case "other":
            return _generate_word(rng)
        case "word":
            return _generate_word(rng).lower()
        case "acronym":
            return _generate_word(rng).upper()
        case "code":
            return "".join(rng.choices(hex_digits, k=length))
        case "secret":
            alphabet = rng.choice([hex_digits, string.ascii_letters + string.digits])
            return "".join(rng.choices(alphabet, k=length))
        case "access_key":
            chars = rng.choices(string.ascii_uppercase + "234567", k=16)
            return _ACCESS_KEY_PREFIX + "".join(chars)
    return ""


def _generate_word(rng: Random) -> str:
    length = rng.randint(3, 11)
    letters = (
        rng.choice("aeiou" if i % 2 else "bcdfghklmnprstvwz") for i in range(length)
    )
    return "".join(letters).capitalize()
