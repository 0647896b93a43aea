"""Replace PII with keyed, format-preserving pseudonyms, using built-in SQL functions only.

Each validated value is encoded as mixed-radix symbols and encrypted by an alternating Feistel network with
symbol-wise addition, as in the FFX mode (Bellare, Rogaway and Spies, 2010). This permutes the valid values
of each format: for a given key, the mapping is deterministic across documents and runs, collision-free
and reversible. It needs no lookup table and no shuffle.

The key is part of the query plan. Set `spark.sql.redaction.string.regex` to `feistel:\\w+` to redact it from logs.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import DataFrame

from careloom.functions.sql import literal, quoted
from careloom.llm.expressions import interleave, let

_ROUNDS = 10
# Dates stay within their 200-year span. The longest such span, 1900 to 2099, has 17 * 4297 days.
_SPAN_YEARS = 200
_SPAN_START = 1900
_DAY_RADICES = (17, 4297)
# At least a sixth of the steps yield an allowed date, so a cycle walk of this length fails once in 10 ** 31.
_MAX_CYCLE_WALK_STEPS = 400
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?"""
_LOCAL_PART = r"[\p{L}\d._%+-]"
_ALPHANUMERIC_PATTERN = literal(r"[\p{L}0-9]")
_HELD_BYTES = 4096


@cache
def _build_alphabets() -> tuple[str, str]:
    """Return the first code point and the radix of each alphabet, as two SQL arrays.

    An alphabet is a contiguous range of digits, same-case letters or alternating-case letters. The Unicode version
    is pinned to keep pseudonyms stable. All other characters have radix 1 and are left unchanged.
    """
    categories = [ucd_3_2_0.category(chr(code_point)) for code_point in range(0x30000)]
    runs = groupby(
        (
            "digit"
            if 48 <= cp < 58
            else cat[0] == "L"
            and (cat if cat in categories[cp - 1 : cp + 2 : 2] else "L")
        )
        for cp, cat in enumerate(categories)
    )
    symbol_flags, sizes = zip(
        *((bool(category), len(list(run))) for category, run in runs)
    )
    radices = (size if is_symbol else 1 for is_symbol, size in zip(symbol_flags, sizes))
    return tuple(
        f"from_json('{list(values)}', 'array<int>')"
        for values in (accumulate(sizes, initial=0), radices)
    )


@dataclass(frozen=True)
class _Cipher:
    """Builds SQL expressions for the keyed permutation or its inverse."""

    seed: str
    inverse: bool

    def numbers(self, symbols: str, radices: str) -> str:
        """Apply the cipher to an array of mixed-radix digits. Even and odd positions form the two Feistel halves."""
        rounds, sign = (
            (f"{_ROUNDS - 1}, 0", "-") if self.inverse else (f"0, {_ROUNDS - 1}", "+")
        )
        fixed_half = "filter(state, (other, spot) -> spot % 2 != turn % 2)"
        round_input = f"concat_ws('|', {literal(self.seed)}, turn, string(radices), string({fixed_half}))"
        shift = "bigint(conv(left(sha2(concat(round_key, place), 256), 12), 16, 10))"
        shifted = f"IF(place % 2 = turn % 2, int(pmod(symbol {sign} {shift}, radices[place])), symbol)"
        round_expr = let(
            "round_key",
            f"sha2({round_input}, 256)",
            f"transform(state, (symbol, place) -> {shifted})",
        )
        network = f"aggregate(sequence({rounds}), CAST({symbols} AS ARRAY<INT>), (state, turn) -> {round_expr})"
        return let("radices", radices, network)

    def characters(self, text: str) -> str:
        """Apply the cipher to a string's letters and digits, preserving separators and each character's alphabet."""
        starts, radices = _build_alphabets()
        non_ascii = f"size(filter({starts}, zero -> zero <= point)) - 1"
        alphabet_index = f"CASE WHEN point < 58 THEN 1 WHEN point < 91 THEN 3 WHEN point < 123 THEN 5 ELSE {non_ascii} END"
        encoded = let(
            "radix",
            f"{radices}[run]",
            f"struct(point, (point - {starts}[run]) % radix AS at, radix)",
        )
        decoded = "decode(unhex(lpad(hex(old.point - old.at + new), 8, '0')), 'UTF-32')"
        permuted = f"zip_with(letters, {self.numbers('letters.at', 'letters.radix')}, (old, new) -> {decoded})"
        code_points = f"transform(regexp_extract_all(plain, {_ALPHANUMERIC_PATTERN}, 0), letter -> ascii(letter))"
        letters = (
            f"transform({code_points}, point -> {let('run', alphabet_index, encoded)})"
        )
        return let(
            "plain",
            text,
            let(
                "letters",
                letters,
                interleave(f"split(plain, {_ALPHANUMERIC_PATTERN})", permuted),
            ),
        )


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format as three consecutive regex patterns. `head` and `tail` are preserved, and `body` is replaced.

    `pseudonym` builds the SQL for the new body in terms of `head` and `body`; it is null for an invalid value.
    """

    kind: str
    head: str
    body: str
    tail: str = ""
    pseudonym: Callable[[_Cipher], str] = lambda cipher: cipher.characters("body")


def _luhn_sum(number: str) -> str:
    digits = f"reverse(regexp_extract_all({number}, '[0-9]', 0))"
    weighted = f"transform({digits}, (digit, back) -> int(digit) * (1 + back % 2))"
    return (
        f"aggregate({weighted}, 0L, (total, term) -> total + term % 10 + term DIV 10)"
    )


def _pseudonymize_card(cipher: _Cipher) -> str:
    payload = cipher.characters("left(body, length(body) - 1)")
    with_check_digit = let(
        "payload",
        payload,
        f"concat(payload, pmod(-{_luhn_sum('concat(head, payload, 0)')}, 10))",
    )
    return f"IF({_luhn_sum('concat(head, body)')} % 10 = 0, {with_check_digit}, NULL)"


def _mod_97(text: str) -> str:
    values = f"transform(regexp_extract_all({text}, '[0-9A-Z]', 0), mark -> int(conv(mark, 36, 10)))"
    return f"aggregate({values}, 0, (rest, term) -> (rest * IF(term < 10, 10, 100) + term) % 97)"


def _pseudonymize_iban(cipher: _Cipher) -> str:
    check_digits = (
        f"lpad(string(98 - {_mod_97('concat(account, head, 0, 0)')}), 2, '0')"
    )
    with_check_digits = let(
        "account",
        cipher.characters("substr(body, 3)"),
        f"concat({check_digits}, account)",
    )
    remainder = _mod_97("concat(substr(body, 3), head, left(body, 2))")
    return f"IF({remainder} = 1 AND left(body, 2) BETWEEN '02' AND '98', {with_check_digits}, NULL)"


def _pseudonymize_ip_address(cipher: _Cipher) -> str:
    lower_bound = "element_at(array(0, 10, 100), length(octet))"
    permuted = cipher.numbers(
        f"transform(octets, octet -> int(octet) - {lower_bound})",
        "transform(octets, octet -> element_at(array(10, 90, 156), length(octet)))",
    )
    address = f"array_join(zip_with(octets, {permuted}, (octet, new) -> string({lower_bound} + new)), '.')"
    is_valid = f"forall(octets, octet -> int(octet) BETWEEN {lower_bound} AND 255)"
    return let("octets", "split(body, '[.]')", f"IF({is_valid}, {address}, NULL)")


def _pseudonymize_ssn(cipher: _Cipher) -> str:
    # Area numbers range from 001 to 899, excluding 666, and no field may be all zeros.
    symbols = (
        "array(fields[0] - IF(fields[0] > 666, 2, 1), fields[1] - 1, fields[2] - 1)"
    )
    formatted = "format_string('%03d-%02d-%04d', new[0] + IF(new[0] < 665, 1, 2), new[1] + 1, new[2] + 1)"
    ssn = let("new", cipher.numbers(symbols, "array(898, 99, 9999)"), formatted)
    is_valid = "array_min(fields) > 0 AND fields[0] < 900 AND fields[0] != 666"
    return let(
        "fields", "CAST(split(body, '-') AS ARRAY<INT>)", f"IF({is_valid}, {ssn}, NULL)"
    )


def _pseudonymize_date(cipher: _Cipher) -> str:
    """Build the SQL that pseudonymizes a date, preserving its format.

    Unless the year comes first, dates are parsed month first with slashes and day first otherwise, falling back to
    the opposite order. That order depends on `day > 12`, so the cipher cycle-walks until this matches the original.
    """
    high_radix, low_radix = _DAY_RADICES
    day_offset = "datediff(walk.date, make_date(first_year, 1, 1))"
    permuted = cipher.numbers(
        f"array({day_offset} DIV {low_radix}, {day_offset} % {low_radix})",
        f"array({high_radix}, {low_radix})",
    )
    next_date = let(
        "parts",
        permuted,
        f"date_add(make_date(first_year, 1, 1), parts[0] * {low_radix} + parts[1])",
    )
    in_span = f"year(next) BETWEEN greatest(first_year, 1) AND least(first_year + {_SPAN_YEARS - 1}, 9999)"
    step = let(
        "next",
        next_date,
        f"struct(next AS date, {in_span} AND (day(next) > 12) = (day(old) > 12) AS ended)",
    )
    initial = "struct(old AS date, FALSE AS ended)"
    cycle_walk = f"aggregate(sequence(1, {_MAX_CYCLE_WALK_STEPS}), {initial}, (walk, _) -> IF(walk.ended, walk, {step})).date"
    new_date = let(
        "first_year",
        f"year(old) - pmod(year(old) - {_SPAN_START}, {_SPAN_YEARS})",
        cycle_walk,
    )

    date_part = "CASE spot WHEN spots[0] THEN year(new) WHEN spots[1] THEN month(new) ELSE day(new) END"
    fields = f"transform(fields, (field, spot) -> lpad(string({date_part}), length(field), '0'))"
    formatted = let(
        "new", new_date, f"array_join({fields}, regexp_substr(body, '[-/.]'))"
    )
    parsed_date = "try_cast(concat_ws('-', fields[spots[0]], fields[spots[1]], fields[spots[2]]) AS DATE)"
    is_month_first = "IF(contains(body, '/'), fields[0] <= '12', fields[1] > '12')"
    field_order = f"IF(length(fields[0]) = 4, array(0, 1, 2), IF({is_month_first}, array(2, 0, 1), array(2, 1, 0)))"
    pseudonym = let("old", parsed_date, f"IF(year(old) > 0, {formatted}, NULL)")
    return let("fields", "split(body, '[-/.]')", let("spots", field_order, pseudonym))


_DATE_PATTERN = "|".join(
    rf"\d\d(?:\d\d{sep}\d\d{sep}|{sep}\d\d{sep}\d\d)\d\d"
    for sep in map(re.escape, "-/.")
)

# Formats in priority order, for when several match at the same position.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        f"(?<!{_LOCAL_PART})",
        rf"{_LOCAL_PART}++@[\p{{L}}\d.-]*[\p{{L}}\d]",
        r"\.\p{L}{2,}",
    ),
    _PiiFormat("card", r"(?<!\d\.)\d\d", r"\d{11,17}", pseudonym=_pseudonymize_card),
    _PiiFormat(
        "card",
        r"2[2-7]|[3-6]\d",
        r"\d\d(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        pseudonym=_pseudonymize_card,
    ),
    _PiiFormat(
        "ip_address",
        r"(?<!\d\.)",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        r"(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    _PiiFormat(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    _PiiFormat("phone", r"\+1 ?", r"\d{10}"),
    _PiiFormat("phone", r"\+[2-9] ?\d", r"(?:\)?[ -]?\(?\d){6,13}", r"(?!\.\d)"),
    _PiiFormat(
        "social_security_number", "", r"\d{3}-\d\d-\d{4}", pseudonym=_pseudonymize_ssn
    ),
    _PiiFormat("date", "", _DATE_PATTERN, pseudonym=_pseudonymize_date),
    _PiiFormat(
        "iban",
        "[A-Z]{2}",
        r"\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{0,2}\d)?)",
        r"\b",
        _pseudonymize_iban,
    ),
    _PiiFormat("secret", "AKIA|ASIA", r"[A-Z\d]{16}"),
    *(
        _PiiFormat("secret", f"{_SECRET_LABEL}[=:] ?{quote}", rf"[^{quote}\n]++", quote)
        for quote in "\"'"
    ),
    _PiiFormat(
        "secret", rf"""{_SECRET_LABEL}(?:= ?["']?|: ?["'])""", r"""[^\s"'=]\S*+"""
    ),
)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in _PII_FORMATS))


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    kinds: Sequence[str] = PII_KINDS,
    count: str | None = None,
) -> DataFrame:
    """Replace each valid value of the given `kinds` in `text` with a pseudonym of the same length.

    Cards must pass the Luhn check, IBANs the mod-97 check, IP addresses and social security numbers their range
    checks, and dates must exist; pseudonyms pass the same checks. Invalid numbers are left as is, but are scanned for
    valid values that start inside them. A labelled secret extends to its closing quote, or else to whitespace.
    Country codes, a card's first two digits, an email's top-level domain and a secret's label are preserved.
    A date stays in its 200-year span, such as 1900 to 2099, and in its day range (1-12 or 13-31). A value maps
    consistently regardless of separators, ASCII letter case and date format.

    `count` names an optional output column for the number of replaced values. Other columns, duplicate rows and
    null ids pass through. Null text stays null, with a count of 0. Texts and values are never truncated.
    """
    return _replace_pii(docs, key, kinds, count, inverse=False)


def restore(
    docs: DataFrame, key: str, *, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymize`, except where a pseudonym and the preceding number happen to form another valid value."""
    return _replace_pii(docs, key, kinds, None, inverse=True)


def _replace_pii(
    docs: DataFrame, key: str, kinds: Sequence[str], count: str | None, *, inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")
    if not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"Choose one or more kinds from {PII_KINDS}.")
    formats = [fmt for fmt in _PII_FORMATS if fmt.kind in kinds]
    pii_pattern = "|".join(
        f"(?:{fmt.head})(?:{fmt.body})(?:{fmt.tail})" for fmt in formats
    )
    # Candidates may overlap, so match them with a zero-width lookahead.
    start_pattern = literal(rf"(?<![A-Za-z\d])(?=({pii_pattern})(?!\d))")
    pseudonym = (
        f"CASE {' '.join(_build_case_branch(fmt, key, inverse) for fmt in formats)} END"
    )
    replaced = let(
        "pieces",
        f"split(concat(' ', text), {start_pattern})",
        _replace_valid_matches(pseudonym),
    )
    result_expr = (
        f"IF(size(found) > 0, {replaced}, named_struct('text', text, 'count', 0))"
    )
    rewritten = let(
        "found", f"regexp_extract_all(coalesce(text, ''), {start_pattern})", result_expr
    )

    packed = docs.selectExpr("struct(*) AS document", "CAST(text AS STRING) AS text")
    columns = [
        name for name in docs.columns if count is None or name.lower() != count.lower()
    ]
    return packed.selectExpr(
        "document", f"explode(array({rewritten})) AS outcome"
    ).selectExpr(
        *(
            f"{'outcome' if name.lower() == 'text' else 'document'}.{quoted(name)}"
            for name in columns
        ),
        *([f"bigint(outcome.count) AS {quoted(count)}"] if count else []),
    )


def _replace_valid_matches(pseudonym: str) -> str:
    """Build the SQL for the new `text` and `count` from the `found` candidates and the `pieces` starting at each.

    The first piece is a space plus the text before the first candidate. Candidates that start within the characters
    `covered` by an earlier replacement are skipped. Output is buffered in bounded chunks to keep the runtime linear.
    """
    covered = "coalesce(length(chosen), so_far.covered)"
    is_buffer_full = f"octet_length(so_far.held) > {_HELD_BYTES}"
    next_state = f"""struct(
        greatest({covered} - length(pieces[number]), 0) AS covered,
        so_far.count + int(chosen IS NOT NULL) AS count,
        IF({is_buffer_full}, array_append(so_far.done, so_far.held), so_far.done) AS done,
        concat_ws('', IF({is_buffer_full}, '', so_far.held), chosen, substr(pieces[number], {covered} + 1)) AS held)"""
    replacement = f"IF(progress.covered > 0, NULL, {let('candidate', 'found[number - 1]', pseudonym)})"
    return f"""aggregate(
        sequence(1, size(found)),
        struct(0 AS covered, 0 AS count, array('') AS done, substr(pieces[0], 2) AS held),
        (progress, number) -> aggregate(array({replacement}), progress, (so_far, chosen) -> {next_state}),
        whole -> named_struct('text', concat_ws('', whole.done, whole.held), 'count', whole.count))"""


def _build_case_branch(fmt: _PiiFormat, key: str, inverse: bool) -> str:
    """Build the CASE branch that pseudonymizes a `candidate` matching this format."""
    cipher = _Cipher(
        "feistel:" + hashlib.sha256(f"{fmt.kind}|{key}".encode()).hexdigest(), inverse
    )
    pattern = literal(rf"^({fmt.head})({fmt.body})({fmt.tail})\z")
    head, body, tail = (
        f"regexp_extract(candidate, {pattern}, {group})" for group in (1, 2, 3)
    )
    value = let(
        "head",
        head,
        let("body", body, f"concat(head, {fmt.pseudonym(cipher)}, {tail})"),
    )
    return f"WHEN candidate RLIKE {pattern} THEN {value}"
