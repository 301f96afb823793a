"""PII candidate extraction and weak labelers, which vote 1 (positive), -1 (negative) or 0 (abstain) on each span."""

from collections.abc import Iterator

import regex

# Well-formed matches of these four kinds are always PII, regardless of votes. The lookbehinds in the first two
# don't affect matches; they avoid retrying at every character of a long run of letters or digits.
BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Common given names and honorifics.
GIVEN_NAMES = frozenset(
    """Ahmed Alice Ana Andrew Anna Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma Fatima
    Hans Helen Ivan James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lisa
    Luis Maria María Marie Mary Matthew Michael Mohammed Nicolas Olga Pablo Patricia Paul Peter Pierre Priya Richard
    Robert Sarah Sophie Stefan Susan Thomas Ursula William Yuki""".split()
)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Major email providers, card issuer prefixes, IBAN country codes and well-known access key prefixes.
MAIL_PROVIDERS = ("gmail", "outlook", "hotmail", "yahoo", "icloud", "proton", "gmx")
CARD_ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "DK",
    "ES",
    "FI",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "NO",
    "PL",
    "PT",
    "SE",
)
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "xoxb-")
STREET_TYPES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")

# Patterns for possible PII. If a pattern has a capture group, that group is the span.
LOOSE_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,64}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,64}+){1,5}",
    "ip": r"(?<![\w:])[0-9a-fA-F]{1,4}+(?:::?[0-9a-fA-F]{1,4}+){2,7}(?![\w:])",
    "card": r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "secret": r"""[=:] ?["']?([\w+/-]{12,200}+)(?![\w+/-])|\b((?:"""
    + "|".join(KEY_PREFIXES)
    + r")[\w-]{16,200})\b",
    "address": r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,30}+){1,3} (?:"
    + "|".join(STREET_TYPES)
    + r"|St|Ave|Rd|Blvd)\b",
    "name": r"\b(?:(?:"
    + "|".join(TITLES)
    + r")\.? ((?&word)(?: (?&word))?)|(\L<given> (?&word)))\b"
    r"(?(DEFINE)(?<word>\p{Lu}\p{Ll}{1,30}+))",
}
KINDS = tuple(LOOSE_PATTERNS)
_LOOSE_REGEXES = {
    kind: regex.compile(pattern, given=GIVEN_NAMES, ignore_unused=True)
    for kind, pattern in LOOSE_PATTERNS.items()
}

# Prefilters that a text must match to contain a candidate of each kind. These run on a whole batch in linear time.
TRIGGERS = {
    "email": r"@|[\[(]at[\])]",
    "ip": r"[0-9]\.[0-9]+\.[0-9]|:[0-9a-fA-F]+:",
    "card": r"([0-9][ -]?){13}",
    "phone": r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
    "ssn": r"-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}",
    "birth_date": r"[0-9][./-][0-9]{1,2}[./-][0-9]",
    "secret": "|".join(["[=:]", *KEY_PREFIXES]),
    "address": r"[0-9] \p{Lu}",
    "name": f"({'|'.join([*TITLES, *sorted(GIVEN_NAMES)])})\\.? \\p{{Lu}}",
}

# Context words shortly before a span that indicate a specific kind, PII in general, or non-PII, respectively.
CUES = {
    "email": "email mail contact write",
    "ip": "ip ipv6 client login address",
    "card": "card visa mastercard amex credit debit",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "secret": "password passwd pwd secret token key apikey bearer",
    "address": "live lives address ship deliver home",
    "name": "name dear signed patient customer " + " ".join(TITLES).lower(),
}
PERSONAL_CUES = frozenset("i me my his her your personal private".split())
IMPERSONAL_CUES = frozenset(
    "isbn sku serial order invoice tracking part version build commit checksum sha id released".split()
)

LABELERS = (
    "strict_pattern",
    "validity",
    "gazetteer",
    "kind_context",
    "personal_context",
)
TRAITS = (
    "stands_alone",
    "has_separators",
    "varied",
    "mixes_letters_and_digits",
    "follows_a_sign",
)
_CONTEXT_CHARACTERS = 40
_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")
# Assignable North American (NANP) phone numbers and SSNs, and plausible dates and IP addresses.
_VALIDITY_PATTERNS = {
    "phone": regex.compile(r"\+.*|\(?[2-9][0-9]{2}\W+[2-9].*"),
    "ssn": regex.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "birth_date": regex.compile(
        r"(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|([0-3]?[0-9][./]){2}(19|20)[0-9]{2}"
    ),
    "ip": regex.compile(r"[0-9.]+|.*::.*|(\w+:){7}\w+"),
}


def candidates(
    text: str, kind: str
) -> Iterator[tuple[str, int, int, bool, list[int], list[int]]]:
    """Yield ``(kind, start, end, is_base, votes, traits)`` for each candidate of ``kind``, ordered by start offset."""
    matches = BASE_PATTERNS[kind].finditer(text) if kind in BASE_PATTERNS else ()
    spans = [
        (*match.span(), True) for match in matches if _is_well_formed(kind, match[0])
    ]
    covered = bytearray(len(text))
    for start, end, _ in spans:
        covered[start:end] = b"\x01" * (end - start)
    loose_spans = (
        match.span(match.lastindex or 0)
        for match in _LOOSE_REGEXES[kind].finditer(text)
    )
    spans += [
        (start, end, False) for start, end in loose_spans if not any(covered[start:end])
    ]
    for start, end, is_base in sorted(spans):
        span = text[start:end]
        before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        yield kind, start, end, is_base, _labeler_votes(
            kind, span, before, is_base
        ), _extract_traits(span, before, text[end : end + 1])


def _extract_digits(span: str) -> str:
    return _NOT_DIGITS.sub("", span)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_well_formed(kind: str, span: str) -> bool:
    match kind:
        case "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in span.split(".")
            )
        case "card":
            return 16 <= len(_extract_digits(span)) <= 19 and _passes_luhn(
                _extract_digits(span)
            )
        case "phone":
            return 8 <= len(_extract_digits(span)) <= 15
    return True


def _labeler_votes(kind: str, span: str, before: str, is_base: bool) -> list[int]:
    """Return each labeler's vote, in ``LABELERS`` order."""
    context = _LETTERS.findall(before.lower())
    has_cue = not set(CUES[kind].split()).isdisjoint(context[-3:])
    personal_vote = int(not PERSONAL_CUES.isdisjoint(context)) - int(
        not IMPERSONAL_CUES.isdisjoint(context[-2:])
    )
    # Most dates and most values after an equals sign are not PII, so a missing cue is a negative vote for them.
    kind_vote = (
        1
        if has_cue
        else -int(
            kind in ("birth_date", "secret") and not span.startswith(KEY_PREFIXES)
        )
    )
    return [
        int(is_base),
        _validity_vote(kind, span),
        _gazetteer_vote(kind, span),
        kind_vote,
        personal_vote,
    ]


def _validity_vote(kind: str, span: str) -> int:
    if kind == "card":
        return 1 if _passes_luhn(_extract_digits(span)) else -1
    if kind == "iban":
        iban = span.replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else -1
        )
    if kind in _VALIDITY_PATTERNS:
        return (
            int(kind != "birth_date")
            if _VALIDITY_PATTERNS[kind].fullmatch(span)
            else -1
        )
    return 0


def _gazetteer_vote(kind: str, span: str) -> int:
    match kind:
        case "email":
            return int(any(provider in span.lower() for provider in MAIL_PROVIDERS))
        case "card":
            return 1 if _extract_digits(span).startswith(CARD_ISSUERS) else -1
        case "iban":
            return 1 if span.startswith(IBAN_COUNTRIES) else -1
        case "secret":
            return int(span.startswith(KEY_PREFIXES))
        case "address":
            return int(span.endswith(STREET_TYPES))
        case "name":
            return int(span.split()[0] in GIVEN_NAMES)
    return 0


def _extract_traits(span: str, before: str, after: str) -> list[int]:
    """Return span features in ``TRAITS`` order. No labeler uses them, so the classifier can generalize beyond votes."""
    return [
        int(not before[-1:].strip("\"'( \t\n") and not after.strip("\"'),.;!? \t\n")),
        int(not span.isalnum()),
        int(len(set(span)) >= min(6, len(span) // 2)),
        int(bool(_extract_digits(span) and _LETTERS.search(span))),
        int(before.rstrip("\"' ").endswith(("=", ":"))),
    ]
