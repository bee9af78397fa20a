"""Pseudonymise personal data (PII) with keyed surrogates of the same type. Runs entirely in the JVM."""

import hashlib
import hmac
import string
from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.frames import join_summary
from ridegauge.llm.corpus import join_on_document_key, with_struct_fields
from ridegauge.llm.entities import (
    GIVEN_NAMES,
    HAN_FAMILY_NAMES,
    NUMBER_CHARACTER,
    NUMERIC_ENTITY_TYPES,
    STREET_TYPES,
    split_on_mentions,
    find_mentions,
    iban_remainder,
    luhn_sum,
)
from ridegauge.session import checkpoint

# After this many collisions a format is considered exhausted, and each further attempt adds one character.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def _letters_in_range(first: str, last: str) -> str:
    return "".join(
        letter
        for letter in map(chr, range(ord(first), ord(last) + 1))
        if letter.isalpha()
    )


# Replacement alphabet for each character pattern. The first matching pattern takes precedence.
ALPHABETS = {
    r"\p{N}": string.digits,
    r"[\p{IsCyrillic}&&\p{Lu}]": _letters_in_range("А", "Я"),
    r"\p{IsCyrillic}": _letters_in_range("а", "я"),
    r"[\p{IsGreek}&&\p{Lu}]": _letters_in_range("Α", "Ω"),
    r"\p{IsGreek}": _letters_in_range("α", "ω"),
    r"\p{IsArabic}": _letters_in_range("ا", "غ"),
    r"\p{IsHebrew}": _letters_in_range("א", "ת"),
    r"\p{IsHan}": _letters_in_range("一", "丿"),
    r"\p{Lu}": string.ascii_uppercase,
    r"\p{L}": string.ascii_lowercase,
}
# Consonants and vowels used to generate synthetic names in each script.
SYLLABLE_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρστ", "αειο"),
    "Latin": ("bdfghklmnprstv", "aeiou"),
}
# Synthetic name suffixes by script and role. Family names matching FEMININE_FAMILY_NAME_PATTERN get feminine suffixes.
NAME_SUFFIXES = {
    "Cyrillic female": "лина мира ния",
    "Cyrillic male": "дим мир слав",
    "Cyrillic family": "нов лев рин",
    "Cyrillic feminine family": "нова лева рина",
    "Greek female": "νίκη ρίνα σία",
    "Greek male": "κλής νίδας φανος",
    "Greek family": "πουλος δάκης νίδης",
    "Greek feminine family": "πούλου δάκη νίδου",
    "Latin female": "bella lina nette",
    "Latin male": "bert mund ric",
    "Latin family": "son ley ner ton rez mann",
}
FEMININE_FAMILY_NAME_PATTERN = r"^(?:\p{IsCyrillic}.*[ая]|\p{IsGreek}.*[^ς])$"
# Characters that are common in Chinese given names, by gender.
HAN_GIVEN_NAME_CHARS = {
    "female": "芳娜敏静丽艳娟霞秀英玲婷雪梅琳洁慧莹",
    "male": "伟强磊军勇杰涛超刚辉鹏斌浩凯健俊峰龙",
}


def _draw(seed: Column, pos: Column | int, size: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, size)`` determined by the keyed seed and the position."""
    return F.pmod(F.xxhash64(seed, F.lit(pos)), F.lit(size)).cast("int")


def _pick_char(alphabet: str, seed: Column, pos: Column | int) -> Column:
    return F.substr(F.lit(alphabet), _draw(seed, pos, len(alphabet)) + 1, F.lit(1))


def _format_preserving_surrogate(value: Column, seed: Column) -> Column:
    """Replace letters and digits, preserving script, case and punctuation. Hex strings remain valid hex."""

    def replace_char(char: Column, pos: Column) -> Column:
        cases = (
            F.when(char.rlike(pattern), _pick_char(letters, seed, pos))
            for pattern, letters in ALPHABETS.items()
        )
        return F.coalesce(*cases, char)

    replaced = F.array_join(F.transform(F.split(value, ""), replace_char), "")
    return F.when(
        value.rlike(r"^(?=.*\d)(?=.*[a-f])[0-9a-f]{12,}$"), _hex_surrogate(value, seed)
    ).otherwise(replaced)


def _hex_surrogate(value: Column, seed: Column) -> Column:
    """Replace every character except colons with a pseudorandom hex digit."""

    def replace_char(char: Column, pos: Column) -> Column:
        return F.when(char == ":", char).otherwise(
            _pick_char(string.hexdigits[:16], seed, pos)
        )

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))[
        key
    ]


def _name_surrogate(
    name: Column, role: Column, seed: Column, n_syllables: int
) -> Column:
    """Generate a pronounceable name with the same script, role and gender."""

    def build_stem(consonants: str, vowels: str) -> Column:
        letters = [
            _pick_char(vowels if pos % 2 else consonants, seed, pos)
            for pos in range(2 * n_syllables)
        ]
        return F.concat(F.upper(letters[0]), *letters[1:])

    script = F.coalesce(
        *(F.when(name.rlike(rf"^\p{{Is{s}}}"), s) for s in SYLLABLE_LETTERS),
        F.lit("Latin"),
    )
    form = F.when(
        (role == "family") & name.rlike(FEMININE_FAMILY_NAME_PATTERN), "feminine family"
    ).otherwise(role)
    suffixes = F.split(_map_lookup(NAME_SUFFIXES, F.concat_ws(" ", script, form)), " ")
    stems = (
        F.when(script == s, build_stem(*alphabets))
        for s, alphabets in SYLLABLE_LETTERS.items()
    )
    return F.concat(
        F.coalesce(*stems), F.get(suffixes, _draw(seed, -1, F.size(suffixes)))
    )


def _han_name_surrogate(name: Column, role: Column, seed: Column) -> Column:
    """Generate a Chinese name with the same length and gender."""

    def replace_char(_: Column, pos: Column) -> Column:
        cases = (
            F.when(role == gender, _pick_char(choices, seed, pos))
            for gender, choices in HAN_GIVEN_NAME_CHARS.items()
        )
        return F.coalesce(
            F.when(pos == 0, _pick_char(HAN_FAMILY_NAMES, seed, pos)), *cases
        )

    return F.array_join(F.transform(F.split(name, ""), replace_char), "")


def _address_surrogate(address: Column, seed: Column, n_syllables: int) -> Column:
    """Generate a synthetic address, preserving the street type and the length of the house number."""
    compound_suffix = f"(?:{'|'.join(STREET_TYPES['German'])})[. ]+\\d"
    street_types = [word for words in STREET_TYPES.values() for word in words]

    def replace_token(token: Column, pos: Column) -> Column:
        new_name = _name_surrogate(
            token, F.lit("family"), F.concat_ws("/", seed, pos), n_syllables
        )
        is_name = token.rlike(r"^\p{Lu}\p{Ll}") & ~token.isin(street_types)
        return (
            F.when(token.rlike(r"\d"), _pick_char(string.digits[1:], seed, pos))
            .when(is_name, new_name)
            .otherwise(token)
        )

    return F.array_join(
        F.transform(
            F.split(address, rf"(?<=\P{{L}})|(?=\P{{L}}|{compound_suffix})"),
            replace_token,
        ),
        "",
    )


def _build_iban(country: Column, account: Column) -> Column:
    check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the given names within each script and gender. No name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping.update(zip(cycle, [*cycle[1:], cycle[0]]))
    return mapping


def _hmac_sha256(key: str, *parts: Column) -> Column:
    """Compute the HMAC-SHA-256 of the newline-joined parts."""
    key_block = hashlib.sha512(key.encode()).digest()
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    message = F.concat_ws("\n", *parts).cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate one candidate ``surrogate`` for each ``kind`` and ``entity``."""
    kind = F.col("kind")
    entity = F.col("entity")
    seed = F.col("seed")
    masked = F.col("like")
    padding = F.lit("0" * max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS))
    n_syllables = 2 + attempt // 2
    host = F.regexp_extract(entity, r"@(.*)\.", 1)
    # Preserve a card's network digit, an IBAN's country code and an email address's top-level domain.
    part_to_mask = (
        F.when(kind == "email", F.substring_index(entity, "@", 1))
        .when(kind == "card", F.regexp_extract(entity, "^.(.*).$", 1))
        .when(kind == "iban", F.substr(entity, F.lit(5)))
        .when(kind == "ip_address", "")
        .otherwise(entity)
    )
    card = F.concat(F.substring(entity, 1, 1), masked)
    octets = [
        _draw(seed, -1, 223) + 1,
        *(_draw(seed, pos, 256) for pos in (-2, -3, -4)),
    ]
    tld = F.regexp_extract(entity, r"\.[^.]*$", 0)
    surrogate = (
        F.when(
            kind == "common_name", _map_lookup(_build_given_name_mapping(key), entity)
        )
        .when(
            (kind == "name") & entity.rlike(r"^\p{IsHan}"),
            _han_name_surrogate(F.concat(entity, padding), F.col("role"), seed),
        )
        .when(kind == "name", _name_surrogate(entity, F.col("role"), seed, n_syllables))
        .when(kind == "street_address", _address_surrogate(entity, seed, n_syllables))
        .when(
            kind == "email",
            F.concat(
                masked,
                F.lit("@"),
                _format_preserving_surrogate(host, F.col("host_seed")),
                tld,
            ),
        )
        .when(
            kind == "card",
            F.concat(
                card,
                F.pmod(-luhn_sum(F.concat(card, F.lit("0"))), F.lit(10)).cast("string"),
            ),
        )
        .when(kind == "iban", _build_iban(F.substring(entity, 1, 2), masked))
        .when(kind == "ip_address", F.concat(F.concat_ws(".", *octets), masked))
        .when(kind == "ipv6_address", _hex_surrogate(F.concat(entity, padding), seed))
        .otherwise(masked)
    )
    seeds = F.struct(
        _hmac_sha256(key, kind, entity, F.lit(attempt)).alias("seed"),
        _hmac_sha256(key, host).alias("host_seed"),
    )
    masked_struct = F.struct(
        _format_preserving_surrogate(F.concat(part_to_mask, padding), seed).alias(
            "like"
        )
    )
    return with_struct_fields(
        with_struct_fields(entities, seeds), masked_struct
    ).select("kind", "entity", surrogate.alias("surrogate"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``entity`` a ``surrogate`` that is unique within its kind.

    Each round generates a candidate for every unassigned entity. A candidate is rejected if it is a real value in the
    corpus or is already assigned; colliding candidates go to the smallest entity. Common given names are permuted, so
    they never collide. Any other name is generated for the most frequent ``role`` among its mentions.
    """
    pending = entities.groupBy("kind", "entity").agg(
        F.mode("role", deterministic=True).alias("role")
    )
    reserved = pending.filter("kind != 'common_name'").select(
        "kind", F.col("entity").alias("surrogate")
    )
    assignments = []
    for attempt in count():
        candidates = _generate_candidates(pending, key, attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        resolved = candidates.groupBy("kind", "surrogate").agg(
            F.min(F.struct("entity"))["entity"].alias("entity")
        )
        assignments.append(checkpoint(resolved.filter("entity IS NOT NULL")))
        pending = checkpoint(
            pending.join(assignments[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assignments[-1].drop("entity"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text``, and add ``n_entities`` and ``surrogates`` (the kind and text of each, in order).

    Covers names, street, email and IP addresses, phone, card, bank account and national id numbers, and secrets.
    Entities map one-to-one to surrogates across the corpus, regardless of number formatting or email case. Names keep
    their script and gender, streets their type, and numbers their format and a valid checksum. Email addresses that
    share a host get the same surrogate host. Protect both ``key`` and the shared directory: the key lets an attacker
    verify guesses, and the directory contains the original values.

    Null texts, empty texts and texts without entities are unchanged. Results do not depend on ids, and duplicate rows
    get identical results. If a format runs out of unused values, the remaining surrogates are lengthened to avoid
    collisions.
    """
    if not key:
        raise ValueError("surrogates need a key")
    mentions = checkpoint(find_mentions(docs))
    surrogate_lookup = assign_surrogates(mentions.filter("kind IS NOT NULL"), key)
    formatted = _interleave(
        F.split("value", NUMBER_CHARACTER), F.split("surrogate", "")
    )
    new_text = F.when(F.col("kind").isin(*NUMERIC_ENTITY_TYPES), formatted).otherwise(
        F.coalesce("surrogate", "value")
    )
    edit = F.struct("number", "kind", F.concat("cue", new_text).alias("text"))
    edits = (
        join_summary(mentions, surrogate_lookup, ["kind", "entity"])
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )

    def apply_edits(df: DataFrame, summary) -> DataFrame:
        segments = split_on_mentions(F.col("text"))
        text = F.when(summary["edits"].isNull(), F.col("text")).otherwise(
            _interleave(segments, summary["edits"]["text"])
        )
        pii_edits = F.filter(
            F.coalesce(summary["edits"], F.array()), lambda x: x["kind"].isNotNull()
        )
        surrogates = F.transform(pii_edits, lambda x: x.dropFields("number")).alias(
            "surrogates"
        )
        return with_struct_fields(
            df,
            F.struct(
                text.alias("text"),
                F.size(pii_edits).cast("long").alias("n_entities"),
                surrogates,
            ),
        )

    return join_on_document_key(docs, edits, apply_edits)


def _interleave(segments: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )
