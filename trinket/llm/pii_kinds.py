"""Candidate patterns, validators and labeling rules for each kind of PII.

All patterns are designed to run in linear time and without recursion on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Small lowercase gazetteers for English, German, French and Spanish.
GIVEN_NAMES = """
    ahmed alice ana andreas anna antonio barbara bob camille carlos carmen charles claire daniel
    david elena elizabeth emily emma fatima françois hans isabel jacques james jane javier jean
    jennifer john josé joseph juan julia klaus laura linda lucía luis maria maría marie mary michael
    miguel mohammed nicolas patricia paul peter petra pierre priya richard robert sabine sarah
    sophie stefan susan thomas ursula wei william wolfgang""".split()
FAMILY_NAMES = """
    anderson becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález hernández hoffmann johnson jones khan kim laurent lee lopez lópez martin
    martínez meyer miller moreau müller nguyen patel pérez petit rodríguez sánchez schmidt schneider
    singh smith taylor wagner wang weber williams wilson""".split()
FUNCTION_WORDS = """
    and as at by das der die ein el en et for in is it les los of on or que that the to un und une
    was with""".split()
INSTITUTIONS = """
    airport bank college company foundation gmbh hospital hotel inc institute license ltd museum
    school university""".split()
STREET_TYPES = """
    allee avenida ave avenue blvd boulevard calle drive lane platz plaza rd road rue st straße
    strasse street weg""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
KEY_PREFIXES = "aiza akia ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context keywords that precede a name, or that precede or follow a non-PII number.
NAME_CUES = """
    contact dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora signed
    sincerely""".split()
NON_PII_CUES = """
    build chapter checksum commit doi hash invoice isbn order page revision serial sha sku
    version""".split()
UNITS = "bytes dollars eur euros items kg km miles people times units usd years".split()


def build_keyword_pattern(keywords: list[str]) -> str:
    """Build a case-insensitive regex that matches any of the keywords as a whole word."""
    return rf"(?<!\p{{L}})(?iu:{'|'.join(keywords)})(?!\p{{L}})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``hint`` is a cheap prefilter that must match any text containing a match of ``pattern``.
    For ``base`` kinds, ``check`` alone determines whether a match is PII. For other kinds, it
    contributes one vote and the remaining patterns supply the rest.
    """

    name: str
    pattern: str
    hint: str
    base: bool = False
    check: Callable[[Column], Column] | None = None
    usual_form: str | None = None
    harmless_form: str | None = None
    listed: str | None = None
    listed_harmless: str | None = None
    listed_ending: str | None = None
    cues: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card(value: Column) -> Column:
    """Validate the Luhn checksum, returning null unless the value has 14 to 19 digits."""
    return when(
        length(_extract_digits(value)).between(14, 19),
        _passes_luhn(_extract_digits(value)),
    )


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


_DIGIT_PATTERN = "[0-9]"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGIT_PATTERN,
        base=True,
        check=_is_ip,
    ),
    PiiKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _DIGIT_PATTERN, base=True, check=_is_card
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _DIGIT_PATTERN,
        base=True,
        check=_is_phone,
    ),
    PiiKind(
        "mailbox",
        rf"(?<!{_EMAIL_LOCAL_CHAR_PATTERN}){_EMAIL_LOCAL_CHAR_PATTERN}++{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)++",
        hint=r"[\[(](?:at|dot)[\])]| dot | at [A-Za-z0-9-]++\.[A-Za-z0-9-]",
        usual_form=rf".*[\[(]at[\])].*|.*{_DOT}(?:com|de|edu|es|fr|net|org)",
        harmless_form=r"\S+ at \S+",
        listed=build_keyword_pattern(MAIL_PROVIDERS),
        cues=build_keyword_pattern(
            "contact correo courriel email mail reach write".split()
        ),
    ),
    PiiKind(
        "tel",
        r"(?<![\w.-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ ./-])"
        r"[0-9]{3}[ .-]?[0-9]{4}(?![.-]?[0-9])",
        _DIGIT_PATTERN,
        usual_form=r".*[+(].*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
        listed_harmless=r"^\(?8(?:00|77|88)\b",
        cues=build_keyword_pattern(
            "call cell fax handy mobile phone tel tél telefon teléfono téléphone".split()
        ),
    ),
    PiiKind(
        "number",
        r"(?<![\w.-])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8,19}+)"
        r"(?![.-]?[0-9]|\w)",
        _DIGIT_PATTERN,
        check=_is_card,
        usual_form="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        harmless_form=r"([0-9])(?:\1|[ -])*+|[0-9]{1,4}0{5,}",
        cues=build_keyword_pattern(
            "account card carte karte konto mastercard passport security ssn tarjeta visa".split()
        ),
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _DIGIT_PATTERN,
        check=_is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
        cues=build_keyword_pattern("account compte cuenta iban konto".split()),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        _DIGIT_PATTERN,
        usual_form=r"(?=.*?[a-z][A-Z])(?=.*?[A-Za-z][0-9]++[A-Za-z]).*",
        harmless_form=r"(?:(?:[A-Za-z]++|[0-9]++)(?:[_-]|$))++|[A-Za-z]++[0-9]++",
        listed=f"^(?i:{'|'.join(KEY_PREFIXES)})",
        cues=build_keyword_pattern(
            "apikey bearer key passwd password passwort secret token".split()
        ),
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        _DIGIT_PATTERN,
        listed=build_keyword_pattern(STREET_TYPES),
        listed_harmless=build_keyword_pattern(FUNCTION_WORDS),
        listed_ending=build_keyword_pattern(STREET_TYPES),
        cues=build_keyword_pattern(
            "address adresse dirección live lives resides wohnt".split()
        ),
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?={_CAPITALIZED_WORD_PATTERN} \p{{Lu}})(?!{build_keyword_pattern(NAME_CUES + FUNCTION_WORDS)})"
        rf"{_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN}){{1,2}}",
        hint=r"\p{Ll} \p{Lu}",
        harmless_form=r"(\S+) \1.*",
        listed=f"^{build_keyword_pattern(GIVEN_NAMES)}",
        listed_harmless=build_keyword_pattern(
            FUNCTION_WORDS + INSTITUTIONS + STREET_TYPES
        ),
        listed_ending=build_keyword_pattern(FAMILY_NAMES),
        cues=build_keyword_pattern(NAME_CUES) + r"(?=(?: is)?\W*$)",
    ),
)
