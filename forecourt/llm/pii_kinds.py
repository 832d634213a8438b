"""PII entity types: the candidate patterns and labeling functions for each type."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substring_index,
    transform,
    when,
)

from forecourt.llm.columns import bind
from forecourt.llm.gazetteers import Gazetteers

# Returns true for PII, false for non-PII, or null to abstain.
VoteFunction = Callable[[Column], Column]

# Context keywords indicating that the following number is a non-personal identifier.
_NON_PII_CUES = "build|invoice|isbn|order|part|ref|release|serial|sku|ticket|version"

# Negative signals for person names: a preceding article, or a location or organization suffix.
_ARTICLES = "a|an|the|der|die|das|le|la|les|el|los|las"
_NON_PERSON_SUFFIXES = (
    "Avenue|Bank|Bay|Bridge|Center|Centre|Church|City|College|Company|County|Department|Foundation|"
    "Group|Hospital|Hotel|Inc|Institute|Island|Lake|License|Ltd|Museum|Office|River|Road|School|"
    "Service|Square|Station|Street|Support|Team|University|Valley"
)

_TITLE = r"(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? "
_NAME = r"\p{Lu}\p{Ll}++"
_NAME_WITHOUT_TITLE = f"(?!{_TITLE}){_NAME}"


def cue_pattern(cues: str) -> str:
    """Build a regex that matches text with one of the cues among its last three words."""
    return rf"(?iU)\b(?:{cues})\b(?:\W++\w++){{0,2}}\W*+\z"


@dataclass(frozen=True)
class Kind:
    """Detection rules for one PII entity type.

    ``pattern`` extracts candidates, and ``hint`` is a prefilter that any text containing a
    candidate must match. ``form`` and ``gazetteer`` vote on a candidate's value. ``cues`` lists
    positive context keywords, and ``against`` matches preceding text that suggests non-PII. If
    ``form_decides`` is set, a well-formed candidate is PII regardless of the other votes.
    ``overlapping`` holds extra patterns for candidates that overlap a match of ``pattern`` and
    would otherwise be missed.
    """

    name: str
    pattern: str
    hint: str | None
    form: VoteFunction
    gazetteer: Callable[[Gazetteers, Column], Column]
    cues: str
    form_decides: bool = False
    against: str = cue_pattern(_NON_PII_CUES)
    overlapping: tuple[str, ...] = ()


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = split(reverse(_digits(value)), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: digit + i % 2 * (digit - 9 * (digit > 4).cast("int")),
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_digits(value)).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    Move the first four characters to the end, convert letters to numbers and expect remainder 1.
    """
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return remainder == 1


def _mailbox_vote(lists: Gazetteers, value: Column) -> Column:
    is_role_mailbox = lists.has("mailboxes", substring_index(value, "@", 1))
    has_known_tld = lists.has("domains", substring_index(value, ".", -1))
    return when(is_role_mailbox, False).when(has_known_tld, True)


def _number_prefix_labeler(
    list_name: str, min_digits: int, max_digits: int
) -> Callable[[Gazetteers, Column], Column]:
    """Build a labeling function that checks the digit count and requires a listed prefix."""
    return lambda lists, value: bind(
        _digits(value),
        lambda digits: length(digits).between(min_digits, max_digits)
        & lists.has_prefix(list_name, digits),
    )


def _has_non_person_suffix(value: Column) -> Column:
    return value.rlike(rf" (?:{_NON_PERSON_SUFFIXES})\z")


def _is_name(value: Column) -> Column:
    return when(value.rlike(f"^{_TITLE}"), True).when(
        _has_non_person_suffix(value), False
    )


def _known_name_vote(lists: Gazetteers, value: Column) -> Column:
    """Vote for names found in the gazetteers and against common words.

    Abstain on unlisted names because the gazetteers are incomplete, and on values with a
    non-person suffix because places are often named after people.
    """
    first_name = substring_index(regexp_replace(value, f"^{_TITLE}", ""), " ", 1)
    last_name = substring_index(value, " ", -1)
    is_common = lists.has("common_words", first_name) | lists.has(
        "common_words", last_name
    )
    is_listed = lists.has("given_names", first_name) | lists.has(
        "family_names", last_name
    )
    return when(is_common, False).when(is_listed & ~_has_non_person_suffix(value), True)


# The possessive quantifiers and lookbehinds do not change the matches. They prevent deep
# recursion and repeated match attempts within long runs of the same characters.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        form=lambda _: lit(True),
        gazetteer=_mailbox_vote,
        cues="e-?mail|mailto|contact|write to|courriel|correo",
        form_decides=True,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        form=lambda value: ~value.rlike(
            "[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"
        ),
        gazetteer=lambda lists, value: ~lists.has_prefix("reserved_networks", value),
        cues="ip|address|host|client|login|logged in",
        form_decides=True,
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        form=_is_card,
        gazetteer=_number_prefix_labeler("card_issuers", 13, 19),
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        form_decides=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        form=lambda value: length(_digits(value)).between(9, 15),
        gazetteer=_number_prefix_labeler("calling_codes", 7, 15),
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        form_decides=True,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        hint="[0-9]",
        form=lambda value: _digits(value).rlike("^[2-9]..[2-9]"),
        gazetteer=lambda _, value: when(
            _digits(value).rlike("^8(00|33|44|55|66|77|88)"), False
        ),
        cues="phone|tel|call|mobile|fax",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="[0-9]",
        form=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        gazetteer=lambda *_: lit(None).cast("boolean"),
        cues="ssn|social security|taxpayer",
    ),
    Kind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint="[0-9]",
        form=_is_iban,
        gazetteer=lambda lists, value: when(
            ~lists.has_prefix("iban_countries", value), False
        ),
        cues="iban|account|konto|compte|cuenta",
    ),
    Kind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_TITLE}(?:{_NAME} )?|{_NAME} (?!{_TITLE})){_NAME}",
        hint=None,
        form=_is_name,
        gazetteer=_known_name_vote,
        cues="name|named|dear|signed|regards|patient|customer|nom|nombre",
        against=rf"(?iU)\b(?:{_ARTICLES}) \z",
        # In a run of capitalized words, match the pairs starting at the second, fourth, etc.
        overlapping=(
            rf"(?=\p{{Lu}})(?<=\p{{Lu}}\p{{Ll}}{{1,30}} ){_NAME_WITHOUT_TITLE} {_NAME_WITHOUT_TITLE}",
        ),
    ),
)
