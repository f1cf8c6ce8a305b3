"""PII detection rules: high-confidence patterns, candidate span extraction, and labelers that vote on candidates."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Gazetteers: common given names and surnames in English, German, French and Spanish; words that indicate
# non-person entities; and keywords that precede non-personal identifiers.
_GIVEN_NAMES = """Alejandro Alice Andrea Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles
    Christine Christopher Claudia Daniel David Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane
    Javier Jean Jennifer Jessica John Joseph José Juan Julia Jürgen Karen Klaus Laura Linda Lucía Manuel Margaret Maria
    Marie Mary María Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
_SURNAMES = """Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Hoffmann
    Johnson Jones Lefebvre López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Schmidt Schneider Smith
    Sánchez Taylor Thompson Wagner Weber Williams Wilson"""
_NON_PERSON_WORDS = """Agreement Airport Association Bank Bridge City College Commons Company Corporation Foundation Inc
    Institute Library License Ltd Museum Park Policy Public Reserved Road Service States Street University"""
_IDENTIFIER_KEYWORDS = "build checksum commit doi hash invoice isbn md5 order release revision serial sha sha256 sku version"

_CONTEXT_CHARS = 40


def _build_keyword_pattern(keywords: str) -> str:
    return rf"\b(?:{'|'.join(keywords.split())})\b"


def _compile_alternation(*patterns: str) -> re.Pattern:
    return re.compile("|".join(patterns))


def _compile_context_pattern(keywords: str) -> re.Pattern:
    """Compile a regex for text ending in a keyword followed by at most two words in the same sentence."""
    return re.compile(
        rf"(?<![^\W_])(?:{'|'.join(keywords.split())})\b\.?(?:[^\w.\n]+[^\W\d]+){{0,2}}[^\w.\n]*\Z",
        re.I,
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ip(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        12 <= len(digits) <= 19
        and (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


class Span(NamedTuple):
    """A PII type and its ``[start, end)`` range in a text, in code points."""

    kind: str
    start: int
    end: int


# Lookbehinds skip start positions that cannot match if the previous one failed, keeping long runs linear in time.
_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_AHEAD = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_NUMBERS = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
_DIGIT = re.compile("[0-9]")

HIGH_CONFIDENCE_PII_TYPES = ("email", *_NUMBERS)


def find_high_confidence_spans(text: str) -> Iterator[Span]:
    """Yield spans of well-formed email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and non-overlapping per PII type. If a match fails validation, its substrings are not tried.
    """
    position = 0
    if "@" in text:
        while match := _EMAIL_HERE.match(text, position) or _EMAIL_AHEAD.search(
            text, position
        ):
            position = match.end()
            yield Span("email", *match.span())
    if first_digit := _DIGIT.search(text):
        for kind, (pattern, is_valid) in _NUMBERS.items():
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


class PiiType(NamedTuple):
    """Candidate extraction and labeling rules for one PII type.

    ``finder`` is a high-recall pattern run only on lines matching ``trigger``; its first capture group, if any
    matched, is the span. ``typical`` is a high-precision format, and ``listed`` matches gazetteer entries.
    """

    trigger: re.Pattern
    finder: re.Pattern
    cue: re.Pattern
    typical: re.Pattern | None = None
    listed: re.Pattern | None = None
    check: Callable[[str], bool] | None = None


_TECHNICAL_CHARS = re.compile(r"[0-9@=:\[(]")
# Latin letters used in European languages, through the Unicode Latin Extended-A block.
_UPPER, _LOWER = (
    f"[{''.join(filter(is_case, map(chr, range(0x180))))}]"
    for is_case in (str.isupper, str.islower)
)
_NAME_WORD = f"(?:O['’]|Ma?c)?{_UPPER}{_LOWER}{{1,24}}+(?:-{_UPPER}{_LOWER}{{1,24}}+)?"
_TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora"
_NAME_PREFIXES = f"{_TITLES} Ask Call Contact Dear Hello Hi Thanks"
_PASSWORD_WORDS = "passwd password passwort pwd"
_SECRET_WORDS = f"{_PASSWORD_WORDS} apikey bearer key secret token"
_STREET_WORDS = "Ave Avenue Blvd Boulevard Drive Lane Road Street avenue rue"
# German and Spanish street addresses, where the house number comes last.
_STREET_SUFFIX = r"(?:allee|gasse|platz|str\.|strasse|straße|weg)"
_STREET_PREFIXES = "Avenida Calle Paseo Plaza"
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|\.)?"
_URL_USER = r"://[^\s:/@]*+:"
_JWT = r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
# A PEM-encoded private key (RFC 7468), complete or truncated.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[A-Za-z0-9+/=]{16,}+)++)"
)

PII_TYPES = {
    "email": PiiType(
        re.compile(r"@|[\[(]at[\])]"),
        re.compile(
            r"(?<![\w.%+-])[\w.%+-]{1,64}+(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
        ),
        _compile_context_pattern("contact correo courriel email mail write"),
        typical=re.compile(r".+(?:\.|dot[\])] ?)[^\W\d]{2,}"),
        listed=re.compile(
            _build_keyword_pattern(
                "com de edu es fr gmail gov hotmail net org outlook uk yahoo"
            ),
            re.I,
        ),
    ),
    "ip": PiiType(
        _TECHNICAL_CHARS,
        re.compile(
            r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?!\.?\w)"
        ),
        _compile_context_pattern("client host ip ipv4 ipv6 login server"),
        listed=re.compile(r"\A(?:2001|2a0.|fe80):", re.I),
        check=lambda text: _is_ip(text) and bool(_extract_digits(text)),
    ),
    "card": PiiType(
        _TECHNICAL_CHARS,
        re.compile(
            r"(?<![\w.+])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)"
        ),
        _compile_context_pattern("amex card carte kreditkarte mastercard tarjeta visa"),
        typical=re.compile(r"[3-6][0-9]{3}(?:[ .-][0-9]+)+"),
        check=_is_card_number,
    ),
    "phone": PiiType(
        _TECHNICAL_CHARS,
        _compile_alternation(
            r"(?<![\w.+-])(?:\+?[0-9]{1,4}[ .-]?)?(?:\([0-9]{2,5}\) ?)?[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}(?!\w)",
            r"(?<![\w.+-])[0-9]{9,12}(?!\w)",
        ),
        _compile_context_pattern(
            "call cell fax mobile phone tel telefon telephone teléfono téléphone"
        ),
        typical=re.compile(
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        ),
        listed=re.compile(r"\A(?:\+|00)(?:1|33|34|44|47|49)[ .(-]"),
    ),
    "ssn": PiiType(
        _TECHNICAL_CHARS,
        re.compile(r"(?<![\w.-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        _compile_context_pattern("security ssn taxpayer"),
        typical=re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    "iban": PiiType(
        _TECHNICAL_CHARS,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        _compile_context_pattern("account compte cuenta iban konto"),
        check=_is_iban,
    ),
    "secret": PiiType(
        _TECHNICAL_CHARS,
        _compile_alternation(
            rf"""(?<![^\W_])(?i:{'|'.join(_PASSWORD_WORDS.split())})["']? ?[=:] ?["']([^\s"'\[]{{4,}}+)["']""",
            rf"""(?<![^\W_])(?i:{'|'.join(_SECRET_WORDS.split())})["']? ?[=:] ?["']?"""
            r"""(?=[^\s"']{0,64}?[0-9_])([\w!@#$%^&*+/=.-]{5,}[\w=])""",
            rf"{_URL_USER}([^\s@/\[]++)@",
            rf"(?<![\w-])(?:{_JWT}|(?=[A-Za-z_-]{{0,64}}+[0-9]|AKIA)[A-Za-z0-9_-]{{20,}}+)",
        ),
        _compile_alternation(
            f"(?i:{_compile_context_pattern(_SECRET_WORDS).pattern})", rf"{_URL_USER}\Z"
        ),
        typical=_compile_alternation(
            r"(?:AKIA|ASIA)[A-Z0-9]{16}", r"gh[pousr]_\w{36}", _JWT
        ),
        listed=re.compile(r"\A(?:AIza|AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-)"),
    ),
    "private_key": PiiType(
        _PRIVATE_KEY,
        _PRIVATE_KEY,
        _compile_context_pattern(_SECRET_WORDS),
        typical=re.compile(r".*?[A-Za-z0-9+/]{32}.*+", re.S),
        listed=re.compile(_build_keyword_pattern("DSA EC ENCRYPTED OPENSSH PGP RSA")),
    ),
    "birthdate": PiiType(
        _TECHNICAL_CHARS,
        _compile_alternation(
            r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
            rf"\b(?:{_DAY} (?:de )?[^\W\d]{{3,10}}\.?|[A-Z][a-z]{{2,8}}\.? {_DAY}),? (?:de )?[0-9]{{4}}\b",
        ),
        _compile_context_pattern(
            "birth birthday born dob geboren nacida nacido naissance"
        ),
    ),
    "address": PiiType(
        _TECHNICAL_CHARS,
        _compile_alternation(
            rf"(?<![\w.-])[0-9]{{1,5}}(?: (?:rue|avenue)(?: d[eu])?(?: la)?)?(?: {_NAME_WORD}){{1,4}}\b",
            rf"\b{_UPPER}{_LOWER}{{2,24}}{_STREET_SUFFIX} [0-9]{{1,3}}[a-z]?\b",
            rf"{_build_keyword_pattern(_STREET_PREFIXES)}(?: del?)?(?: l[ao]s?)?(?: {_NAME_WORD}){{1,3}},? [0-9]{{1,3}}\b",
        ),
        _compile_context_pattern(
            "address adresse dirección habite lives resides vive wohnt"
        ),
        listed=_compile_alternation(
            _build_keyword_pattern(f"{_STREET_WORDS} {_STREET_PREFIXES}"),
            f"{_STREET_SUFFIX} [0-9]",
        ),
    ),
    "name": PiiType(
        re.compile(_UPPER),
        _compile_alternation(
            rf"{_UPPER}(?<!\w.)(?:"
            + "|".join(
                f"(?<={prefix[0]}){prefix[1:]}" for prefix in _NAME_PREFIXES.split()
            )
            + rf")(?:\.? {_build_keyword_pattern(_TITLES)})?\.? ({_NAME_WORD}(?: {_NAME_WORD}){{0,2}})\b",
            rf"{_UPPER}(?<!\w.){_LOWER}{{1,24}}+(?: [A-Z]\.)?(?: {_NAME_WORD}){{1,2}}\b",
        ),
        re.compile(
            rf"(?:{_build_keyword_pattern(_TITLES)}\.?|\b(?i:name is|name:|signed by|heiße|llamo|appelle)) \Z"
        ),
        listed=re.compile(_build_keyword_pattern(f"{_GIVEN_NAMES} {_SURNAMES}")),
    ),
}

_PLACEHOLDER = re.compile(r"(\w+)(?: \1)+|\W*(\w)(?:\W*\2)+")
_NON_PERSON_TERM = re.compile(_build_keyword_pattern(_NON_PERSON_WORDS))
_NON_PII_CONTEXT = _compile_context_pattern(_IDENTIFIER_KEYWORDS)

LABELERS = ("form", "checksum", "gazetteer", "cue", "counter_cue")


def _get_labeler_votes(kind: str, value: str, left_context: str) -> tuple[int, ...]:
    """Return votes in ``LABELERS`` order: two from patterns, one from gazetteers and two from the left context."""
    pii_type = PII_TYPES[kind]
    has_typical_format = bool(pii_type.typical and pii_type.typical.fullmatch(value))
    in_gazetteer = bool(pii_type.listed and pii_type.listed.search(value))
    return (
        (
            AGAINST
            if _PLACEHOLDER.fullmatch(value)
            else FOR if has_typical_format else ABSTAIN
        ),
        (
            ABSTAIN
            if pii_type.check is None
            else FOR if pii_type.check(value) else AGAINST
        ),
        (
            AGAINST
            if kind == "name" and _NON_PERSON_TERM.search(value)
            else FOR if in_gazetteer else ABSTAIN
        ),
        FOR if pii_type.cue.search(left_context) else ABSTAIN,
        (
            AGAINST
            if kind != "name" and _NON_PII_CONTEXT.search(left_context)
            else ABSTAIN
        ),
    )


def _extract_features(value: str, left_context: str) -> tuple[str, ...]:
    """Return a span's shape and context features, drawn from a small fixed set that the labelers do not use."""
    prev_char = left_context.rstrip(" ")[-1:]
    features = {
        f"length_{min(len(value).bit_length(), 6)}": True,
        "digits": bool(_DIGIT.search(value)),
        "mixed_case": value != value.lower() and value != value.upper(),
        "several_parts": not value.isalnum(),
        "starts_sentence": prev_char in ("", ".", "!", "?"),
        "assigned": prev_char in (":", "=", '"', "'"),
    }
    return tuple(name for name, is_present in features.items() if is_present)


class Candidate(NamedTuple):
    """A potential PII span with its labeler ``votes`` and span features (``traits``)."""

    span: Span
    votes: tuple[int, ...]
    traits: tuple[str, ...]


_PII_TYPES_BY_TRIGGER = {
    trigger: [
        kind for kind, pii_type in PII_TYPES.items() if pii_type.trigger == trigger
    ]
    for trigger in (pii_type.trigger for pii_type in PII_TYPES.values())
}


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all PII candidates in a text. Only private keys span multiple lines; different types may overlap."""
    for trigger, kinds in _PII_TYPES_BY_TRIGGER.items():
        line_end = 0
        while trigger_match := trigger.search(text, line_end):
            line_start = text.rfind("\n", 0, trigger_match.start()) + 1
            line_end = text.find("\n", trigger_match.end())
            line_end = len(text) if line_end < 0 else line_end
            for kind in kinds:
                for match in PII_TYPES[kind].finder.finditer(
                    text, line_start, line_end
                ):
                    span = Span(kind, *match.span(match.lastindex or 0))
                    value = text[span.start : span.end]
                    left_context = text[
                        max(line_start, span.start - _CONTEXT_CHARS) : span.start
                    ]
                    yield Candidate(
                        span,
                        _get_labeler_votes(kind, value, left_context),
                        _extract_features(value, left_context),
                    )
