"""Detect personal data in text with SQL expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.corpus import document_key, let

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Chloé Claire Claudia Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Sabine "
        "Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph "
        "Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Pablo Paul Peter Pierre Richard Robert "
        "Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
# Forms of address that announce a name, by the gender that they imply.
TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
    "either": "Dr Prof".split(),
}
ALL_TITLES = [title for titles in TITLES.values() for title in titles]
# Phrases that a name follows, in any case.
INTRODUCTION_PHRASES = (
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "mein name ist",
    "my name is",
    "ονομάζομαι",
    "меня зовут",
)
# The last letters by which a given name without a telling title is taken to be a woman's.
FEMININE_SUFFIX_PATTERN = "[aeаяαη]$"
# Common Chinese family names, and the forms of address that follow a name, by gender.
HAN_FAMILY_NAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩冯邓曹彭曾肖董袁潘蒋蔡"
)
HAN_TITLES = {"female": "女士 小姐".split(), "male": ["先生"]}
# Words for a street by language, and those that link one to the street's name. German ones end a compound.
STREET_TYPES = {
    "English": "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St".split(),
    "French": "avenue boulevard chemin impasse rue Rue".split(),
    "German": "allee gasse platz strasse straße str weg".split(),
    "Spanish": "Avenida avenida Calle calle Paseo Plaza".split(),
}
STREET_PARTICLES = (
    "de la ",
    "de las ",
    "de los ",
    "de l['’]",
    "del ",
    "des ",
    "du ",
    "de ",
    "d['’]",
)

# Thai, kana, Han and Hangul, which need no space before or after a number or a foreign word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF"
_HAN_CHAR = r"[\u4E00-\u9FFF]"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_START = f"(?<!{_WORD_CHAR})"
_END = f"(?!{_WORD_CHAR})"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?" + _END
_TITLE = rf"(?:{'|'.join(ALL_TITLES)})\.? "
_NAME_PREFIX = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}|(?:{'|'.join(ALL_GIVEN_NAMES)}) )"
_INTRODUCTION_LOOKBEHIND = rf"(?<=\p{{L}} )(?<=(?iu:{'|'.join(INTRODUCTION_PHRASES)}) )"
_PERSON = (
    rf"(?=\p{{Lu}})(?:{_NAME_PREFIX}|{_INTRODUCTION_LOOKBEHIND}){_NAME}(?: {_NAME})?"
)
# The particles and pronouns left out here often precede a title, and are no part of a name.
_HAN_NAME = f"[{HAN_FAMILY_NAMES}][{_HAN_CHAR}&&[^的了和与是位个这那我你他她]]{{1,2}}"
_HAN_PERSON = f"{_HAN_NAME}(?:{'|'.join(title for titles in HAN_TITLES.values() for title in titles)})"
_ANY_PERSON = rf"(?=[\p{{Lu}}{_HAN_CHAR}])(?:{_PERSON}|{_HAN_PERSON})"
_STREET_TYPE_PATTERNS = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_TYPES.items()
}
_STREET_NAME = f"(?:{'|'.join(STREET_PARTICLES)})?{_NAME}(?: {_NAME})?"
_HOUSE_NUMBER = (
    rf"[1-9]\d{{0,4}}+[A-Za-z]?{_END}(?![.-]\d{{2,}}[.-]\d|\.\d| \d{{4}} \d)"
)
_EMAIL_DOMAIN = rf"@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}(?:[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,24}}|[{_UNSPACED_SCRIPT_RANGES}]{{2,3}})"
_HEXTET = r"\p{XDigit}{1,4}+"
_IPV6_PREFIX = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
_IPV6_REST = rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
_IBAN = (
    r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?\d[A-Z\d]{0,2})?"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_PHONE_COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=[ .-])|\d{2})[ .-]?"
_CREDENTIAL_KEYWORD = r"(?i:password|passwd|secret|token|(?:api|access)[_-]?key)"
_ASSIGNMENT_OPERATOR = r"""["']? {0,3}(?:=|:(?= {0,3}[^\s\d]{0,64}+\d)) {0,3}["']?"""


class EntityPattern(NamedTuple):
    """One way to write a kind of entity: the pattern of a cue that stays, and that of the value to replace."""

    kind: str
    cue: str
    value: str


ENTITY_PATTERNS = (
    EntityPattern(
        "email", "", f"{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,63}}+{_EMAIL_DOMAIN}"
    ),
    EntityPattern(
        "email",
        "",
        f"(?<![{_UNSPACED_SCRIPT_RANGES}])[{_UNSPACED_SCRIPT_RANGES}]{{1,64}}+{_EMAIL_DOMAIN}",
    ),
    EntityPattern(
        "secret",
        _CREDENTIAL_KEYWORD + _ASSIGNMENT_OPERATOR,
        r"""(?=[^\s\w]{0,8}+\w)[^\s"',;]{6,}+""",
    ),
    EntityPattern("secret", "A[KS]IA", "[A-Z0-9]{16}" + _END),
    EntityPattern(
        "secret", "gh[opsu]_|sk-|xox[abp]-|Bearer ", r"[\w-]{20,}+(?:\.[\w-]++){0,2}"
    ),
    EntityPattern("iban", "", _IBAN + _END),
    EntityPattern(
        "card",
        r"(?<!\d\.)",
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + _END,
    ),
    EntityPattern("national_id", "", r"\d{3}-\d{2}-\d{4}" + _END),
    EntityPattern("ip_address", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    EntityPattern("ipv6_address", _IPV6_PREFIX, _IPV6_REST + _END),
    EntityPattern(
        "phone",
        f"(?:{_PHONE_COUNTRY_CODE})?",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}" + _END,
    ),
    EntityPattern("phone", _PHONE_COUNTRY_CODE, r"\d(?:[ -]?\d){6,11}(?!\.?\d)"),
    EntityPattern(
        "street_address",
        "",
        f"{_HOUSE_NUMBER} (?:{_NAME} ){{1,3}}{_STREET_TYPE_PATTERNS['English']}{_END}",
    ),
    EntityPattern(
        "street_address",
        "",
        f"{_HOUSE_NUMBER},? {_STREET_TYPE_PATTERNS['French']} {_STREET_NAME}",
    ),
    EntityPattern(
        "street_address",
        "",
        rf"\p{{Lu}}(?=\p{{Ll}}++\.? \d)\p{{Ll}}{{2,30}}{_STREET_TYPE_PATTERNS['German']}\.? {_HOUSE_NUMBER}",
    ),
    EntityPattern(
        "street_address",
        "",
        f"{_STREET_TYPE_PATTERNS['Spanish']} {_STREET_NAME},? {_HOUSE_NUMBER}",
    ),
)
_ANY_ENTITY = "|".join(f"(?:{form.cue}){form.value}" for form in ENTITY_PATTERNS)
# Cheap tests rule out most places first: no mention starts inside a word, and only a Spanish street, as in
# "calle Mayor 12", starts with a lower-case word before another.
_MENTION_START = rf"(?<![a-z])(?!(?=\p{{Ll}}++[.,]? \p{{L}})(?!{_STREET_TYPE_PATTERNS['Spanish']} )){_START}"
# Kinds that are the same entity whatever stands between their characters.
NUMERIC_ENTITY_TYPES = ("card", "iban", "national_id", "phone")
NUMBER_CHARACTER = r"[A-Z\d]"


def _extract_matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _extract_person_names(text: Column) -> Column:
    """The ``names`` of a text's people, the ``given`` ones among them, and those titled ``female`` or ``male``."""

    def read(lines: Column) -> Column:
        def first_after(title: str) -> Column:
            return F.array_distinct(
                _extract_matches(lines, rf"(?m)^{title}(?:{_TITLE})*+({_NAME}) ", 1)
            )

        def han(gender: str) -> Column:
            return _extract_matches(
                lines, f"(?m)^({_HAN_NAME})(?:{'|'.join(HAN_TITLES[gender])})$", 1
            )

        def titled(gender: str) -> Column:
            return F.array_union(
                first_after(rf"(?:{'|'.join(TITLES[gender])})\.? "), han(gender)
            ).alias(gender)

        whole = F.concat(*map(han, HAN_TITLES))
        names = F.array_except(
            F.concat(_extract_matches(lines, _NAME), whole), F.lit(ALL_TITLES)
        )
        given = F.array_union(first_after(""), whole)
        return F.struct(
            names.alias("names"), given.alias("given"), titled("female"), titled("male")
        )

    return let(F.array_join(_extract_matches(text, _ANY_PERSON), "\n"), read)


def _scan(
    text: Column, names: Column, search: Callable[[Column, Column], Column]
) -> Column:
    """Search a text for the fixed forms and its own ``names``, longest first. Only a text with names compiles anew."""
    listed = F.array_join(F.sort_array(names, asc=False), "|")
    spaced = F.concat(
        F.lit(rf"{_MENTION_START}(?:{_ANY_ENTITY}|(?=\p{{Lu}})(?:"),
        listed,
        F.lit(f"){_END})"),
    )
    with_names = F.concat(spaced, F.lit(f"|(?={_HAN_CHAR})(?:"), listed, F.lit(")"))
    without_names = F.lit(f"{_MENTION_START}(?:{_ANY_ENTITY})")
    return F.when(F.size(names) > 0, search(text, with_names)).otherwise(
        search(text, without_names)
    )


def split_on_mentions(text: Column) -> Column:
    """The stretches of a text before, between and after the matches that :func:`find_mentions` lists."""
    return let(
        _extract_person_names(text),
        lambda people: _scan(text, people["names"], F.split),
    )


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number, which ends in zero for a real one."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(place % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    return F.aggregate(
        terms, F.lit(0), lambda total, term: total + term.try_cast("int")
    )


def iban_remainder(number: Column) -> Column:
    """The checksum of an account number without spaces, which is 1 for a real one."""

    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(
        F.split(F.concat(F.substr(number, F.lit(5)), F.substring(number, 1, 4)), ""),
        F.lit(0),
        append,
    )


def _classify_mention(match: Column, people: Column) -> Column:
    """A match's ``kind``, ``cue`` and ``value``, and the ``role`` that a name plays in its text."""

    def described(kind: Column, cue: Column, role: Column) -> Column:
        value = F.substr(match, F.length(cue) + 1)
        return F.struct(
            kind.alias("kind"),
            cue.alias("cue"),
            value.alias("value"),
            role.alias("role"),
        )

    def as_form(form: EntityPattern) -> Column:
        whole = f"^({form.cue}){form.value}$"
        cue = F.regexp_extract(match, whole, 1)
        return F.when(
            match.rlike(whole),
            described(F.lit(form.kind), cue, F.lit(None).cast("string")),
        )

    role = (
        F.when(~F.array_contains(people["given"], match), "family")
        .when(F.array_contains(people["male"], match), "male")
        .when(
            F.array_contains(people["female"], match)
            | match.rlike(FEMININE_SUFFIX_PATTERN),
            "female",
        )
        .otherwise("male")
    )
    name_kind = F.when(match.isin(ALL_GIVEN_NAMES), "common_name").otherwise("name")
    as_name = described(
        F.when(F.array_contains(people["names"], match), name_kind), F.lit(""), role
    )
    return F.coalesce(*map(as_form, ENTITY_PATTERNS), as_name)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Every match of ``FORMS`` and every name in every text, in order of ``number`` within its ``document``.

    ``kind`` is null for a number with a wrong checksum, and ``entity`` is the value in a standard form. A person is
    one or two capitalised words after a common given name, a title or an introduction; each of those words is then a
    mention wherever it stands in that text. The first of two is a given name, whose ``role`` is the gender that its
    title or else its last letter suggests. Any other has the role 'family'. A Chinese name is a common family name
    and a given name before a title; it counts as one given name.
    """
    text = F.col("text")
    kind = F.col("kind")
    value = F.col("value")
    entity = F.col("entity")

    def mentions(people: Column) -> Column:
        return F.transform(
            _scan(text, people["names"], _extract_matches),
            lambda match: _classify_mention(match, people),
        )

    rows = docs.select(document_key().alias("document"), "text")
    rows = rows.select(
        "document",
        F.posexplode(let(_extract_person_names(text), mentions)).alias(
            "number", "mention"
        ),
    )
    standard = (
        F.when(
            kind.isin(*NUMERIC_ENTITY_TYPES),
            F.array_join(_extract_matches(value, NUMBER_CHARACTER), ""),
        )
        .when(kind.isin("email", "ipv6_address"), F.lower(value))
        .otherwise(value)
    )
    real = F.when(kind == "card", luhn_sum(entity) % 10 == 0).when(
        kind == "iban", iban_remainder(entity) == 1
    )
    described = rows.select("document", "number", "mention.*").withColumn(
        "entity", standard
    )
    return described.withColumn("kind", F.when(real.otherwise(True), kind))
