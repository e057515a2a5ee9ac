"""Supported PII kinds, with their candidate extraction patterns and labeling rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)


@dataclass(frozen=True)
class LabelingRule:
    """A labeler's positive and negative regexes. ``no`` takes precedence; the labeler abstains if neither matches."""

    yes: str | None = None
    no: str | None = None


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. ``finder`` extracts candidates after the much cheaper ``trigger`` prefilter.

    If ``check`` is set, it overrides the classifier: a candidate is PII if and only if it passes the check.
    """

    name: str
    trigger: str
    finder: str
    shape: LabelingRule
    gazetteer: LabelingRule
    context: LabelingRule
    check: Callable[[Column], Column] | None = None


def _any_word_pattern(*words: str) -> str:
    return rf"(?iU)\b(?:{'|'.join(words)})\b"


def _preceding_keyword_pattern(*keywords: str) -> str:
    return _any_word_pattern(*keywords) + r"(?:\W+\w+){0,3}\W*$"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_valid_card_number(span: Column) -> Column:
    luhn_doubles = array(*map(lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    reversed_digits = reverse(regexp_extract_all(span, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, luhn_doubles[digit]).otherwise(digit),
    )
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(span)).between(13, 19), passes_luhn).otherwise(
        False
    )


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_HONORIFIC_PATTERN = r"(?:Mrs|Mr|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Sr)\.? "
_NAME_CUES = (
    "Attn",
    "Author",
    "Call",
    "Contact",
    "Dear",
    "Hello",
    "Name",
    "Patient",
    "Regards",
    "Signed",
    "Sincerely",
)
# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = (
    "Alice",
    "Ana",
    "Andrew",
    "Anna",
    "Antonio",
    "Barbara",
    "Carlos",
    "Carmen",
    "Charles",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Emma",
    "Francisco",
    "Hans",
    "Isabel",
    "James",
    "Jane",
    "Jean",
    "Jennifer",
    "Jessica",
    "John",
    "José",
    "Joseph",
    "Juan",
    "Julia",
    "Karen",
    "Klaus",
    "Laura",
    "Linda",
    "Luis",
    "Manuel",
    "Maria",
    "Marie",
    "María",
    "Mary",
    "Matthew",
    "Michael",
    "Michel",
    "Monika",
    "Nathalie",
    "Patricia",
    "Paul",
    "Peter",
    "Philippe",
    "Pierre",
    "Richard",
    "Robert",
    "Sarah",
    "Sophie",
    "Susan",
    "Thomas",
    "Ursula",
    "William",
    "Wolfgang",
)
_STREET_WORDS = (
    "avenue",
    "boulevard",
    "court",
    "drive",
    "lane",
    "place",
    "road",
    "square",
    "street",
    "way",
)
_INSTITUTION_WORDS = (
    "company",
    "foundation",
    "inc",
    "institute",
    "licen[cs]e",
    "ltd",
    "public",
    "university",
)
_PHONE_CONTEXT_RULE = LabelingRule(
    _preceding_keyword_pattern(
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    _preceding_keyword_pattern("invoice", "isbn", "order", "part", "serial"),
)

PII_KINDS = (
    # The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear-time and
    # prevent stack overflows on long inputs.
    PiiKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        LabelingRule(r"^[^@]{1,64}@.*\.[A-Za-z]{2,24}$", r"^\.|\.\.|\.@|\.[0-9]+$"),
        LabelingRule(
            r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
            r"(?i)^(?:info|no-?reply|support)@|\.(?:gif|jpg|png)$",
        ),
        LabelingRule(
            _preceding_keyword_pattern(
                "contact", "e-?mail", "mailto", "reach", "write"
            ),
            _preceding_keyword_pattern("git", "scp", "ssh"),
        ),
        lambda span: lit(True),
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        LabelingRule(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$", r"^[0-9](?:\.[0-9]){3}$"),
        LabelingRule(no=r"^(?:0|10|127|169\.254|192\.168|255)\."),
        LabelingRule(
            _preceding_keyword_pattern("address", "client", "host", "ip", "login"),
            _preceding_keyword_pattern("build", "section", "version"),
        ),
        lambda span: span.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    PiiKind(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        LabelingRule(
            r"^[0-9]{4}([ -]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?$", r"^.{0,12}$"
        ),
        LabelingRule(r"^(?:3[47]|4|5[1-5]|6011|65)", r"^[01789]"),
        LabelingRule(
            _preceding_keyword_pattern("amex", "card", "mastercard", "visa"),
            _preceding_keyword_pattern("isbn", "order", "tracking"),
        ),
        _is_valid_card_number,
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        LabelingRule(r"^\+[1-9].{8,20}$", r"^.{0,8}$"),
        LabelingRule(r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)", r"^\+0"),
        _PHONE_CONTEXT_RULE,
        lambda span: length(_extract_digits(span)).between(9, 15),
    ),
    PiiKind(
        "local_phone",
        "[0-9]",
        r"(?=[0-9(])(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        LabelingRule(r"^\(?[2-9][0-9]{2}\D+[2-9]", r"^\(?[01]"),
        LabelingRule(no=r"^\(?8(?:00|33|44|55|66|77|88)"),
        _PHONE_CONTEXT_RULE,
    ),
    PiiKind(
        "national_id",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        LabelingRule(r"^[0-8]", r"^(?:000|666|9)|-00-|0000$"),
        LabelingRule(no="^123-45-6789$"),
        LabelingRule(
            _preceding_keyword_pattern("social security", "ssn", "tax id"),
            _preceding_keyword_pattern("invoice", "order", "part", "serial"),
        ),
    ),
    PiiKind(
        "birth_date",
        "[0-9]",
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![./-]?[0-9])",
        LabelingRule(no=r"^(?!.*(?:19|20)[0-9]{2})"),
        LabelingRule(no="^(?:1900|1970)-01-01$"),
        LabelingRule(
            _preceding_keyword_pattern("birth", "born", "dob", "geboren"),
            _preceding_keyword_pattern("posted", "published", "updated"),
        ),
    ),
    PiiKind(
        "address",
        "[0-9]",
        rf"(?=[0-9])(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        LabelingRule(no="^0"),
        LabelingRule(
            _any_word_pattern(*_STREET_WORDS), _any_word_pattern(*_INSTITUTION_WORDS)
        ),
        LabelingRule(
            _preceding_keyword_pattern(
                "address", "deliver", "lives?", "resides?", "ship"
            ),
            _preceding_keyword_pattern("copyright", "page"),
        ),
    ),
    PiiKind(
        "masked_email",
        r"[\[(]at[\])]",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        LabelingRule(r"[A-Za-z]{2}$"),
        LabelingRule(
            r"\W(?:com|de|edu|es|fr|gov|net|org|uk)$",
            r"(?i)^(?:info|noreply|support)\W",
        ),
        LabelingRule(
            _preceding_keyword_pattern("contact", "e-?mail", "reach", "write")
        ),
    ),
    PiiKind(
        "name",
        " ",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{'|'.join(_NAME_CUES)}) )"
        rf"(?:{_HONORIFIC_PATTERN}|{_CAPITALISED_WORD_PATTERN} (?:[A-Z]\. )?){_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?",
        LabelingRule(f"^{_HONORIFIC_PATTERN}", r"^(\S+) \1(?: |$)"),
        LabelingRule(
            _any_word_pattern(*_GIVEN_NAMES),
            _any_word_pattern(*_INSTITUTION_WORDS, *_STREET_WORDS),
        ),
        LabelingRule(
            _any_word_pattern(*_NAME_CUES) + r"(?: is)?\W*$",
            _any_word_pattern("city of", "in", "the") + " $",
        ),
    ),
)
