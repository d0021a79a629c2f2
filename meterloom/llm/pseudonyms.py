"""Format-preserving pseudonymization of PII in text, using only built-in Spark expressions.

Each match is validated first to avoid false positives, such as an order number that looks like a card number.
Its non-fixed digits then go through a keyed permutation and its check digits are recomputed. For a given key,
equal values map to the same pseudonym in every document regardless of punctuation, and distinct values never collide.
"""

import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.llm.feistel import cycle_walk, let, permute, rewrite_matches

SECRET_KEY_SETTING = "spark.meterloom.pseudonyms.secret"

_DIGIT = "[0-9]"
_START = "(?<![0-9A-Za-z])"
_END = "(?![0-9A-Za-z])"

# Dates are permuted within the years 1900 to 2099, which span 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_MONTHS = "January February March April May June July August September October November December".split()

# In an email address, each of these characters is replaced with one from the same alphabet.
_ALPHABETS = [string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"]


@dataclass(frozen=True)
class PiiFormat:
    """One text format of a PII kind. ``pseudonym(value, key)`` returns null if the match fails validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits.cast("array<int>")), lambda digit, i: digit * (1 + i % 2)
    )
    return F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )


def _is_valid_card(value: Column) -> Column:
    return value.rlike("^[2-9]") & (_luhn_sum(_extract_digits(value)) % 10 == 0)


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Pseudonymize a card number, preserving the first digit (the card network) and a valid Luhn checksum."""

    def replace_digits(digits: Column) -> Column:
        return let(
            _permute_digits(F.slice(digits, 1, F.size(digits) - 1), F.lit(1), key),
            lambda body: F.array_append(
                body,
                F.pmod(-_luhn_sum(F.array_append(body, "0")), F.lit(10)).cast("string"),
            ),
        )

    return F.when(_is_valid_card(value), rewrite_matches(value, _DIGIT, replace_digits))


def _pseudonymize_embedded_cards(value: Column, key: Column) -> Column:
    """Pseudonymize card numbers within a longer run of four-digit groups. If two overlap, the first is used."""

    def replace_groups(groups: Column) -> Column:
        def candidate_at(index: Column) -> Column:
            return F.concat(*(F.get(groups, index + offset) for offset in range(4)))

        def format_group(offsets: Column, cards: Column, index: Column) -> Column:
            replacement = F.substr(
                F.get(cards, index - offsets[index]), 4 * offsets[index] + 1, F.lit(4)
            )
            return F.coalesce(replacement, groups[index])

        def replace_cards(offsets: Column) -> Column:
            cards = F.transform(
                offsets,
                lambda offset, i: F.when(
                    offset == 0, _pseudonymize_card(candidate_at(i), key)
                ),
            )
            return let(
                cards,
                lambda new_cards: F.transform(
                    groups, lambda _, i: format_group(offsets, new_cards, i)
                ),
            )

        # Compute each group's offset within its card number, or null if it is not part of one.
        markers = F.transform(
            groups,
            lambda _, i: F.when(_is_valid_card(candidate_at(i)), "c").otherwise("x"),
        )
        offsets = F.split(
            F.regexp_replace(F.array_join(markers, ""), "c...", "0123"), ""
        )
        return let(
            F.transform(offsets, lambda offset: offset.try_cast("int")), replace_cards
        )

    return rewrite_matches(value, _DIGIT + "+", replace_groups)


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Pseudonymize a phone number, preserving the country code: one digit for 1 and 7, else the maximum of three."""
    n_digits = F.size(_extract_digits(value))
    prefix_len = (
        F.when(value.rlike(r"^\+[^17]"), 3)
        .when(value.startswith("+") | (n_digits == 11), 1)
        .otherwise(0)
    )
    return F.when(
        n_digits.between(8, 15),
        rewrite_matches(
            value, _DIGIT, lambda digits: _permute_digits(digits, prefix_len, key)
        ),
    )


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Pseudonymize an SSN within the issuable range: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    ranks = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(permute(ranks, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count and leading zero, if any."""

    def min_value(octet: Column) -> Column:
        return F.when(octet.startswith("0"), 0).otherwise(
            F.element_at(F.lit([0, 10, 100]), F.length(octet))
        )

    def radix(octet: Column) -> Column:
        radix_by_length = F.when(octet.startswith("0"), F.lit([10, 10, 100])).otherwise(
            F.lit([10, 90, 156])
        )
        return F.element_at(radix_by_length, F.length(octet))

    def replace_octets(octets: Column) -> Column:
        ranks = F.transform(octets, lambda octet: octet.cast("int") - min_value(octet))
        return F.zip_with(
            octets,
            permute(ranks, F.transform(octets, radix), key),
            lambda octet, rank: F.lpad(
                (rank + min_value(octet)).cast("string"), F.length(octet), "0"
            ),
        )

    is_valid = F.array_max(F.split(value, r"\.").cast("array<int>")) <= 255
    return F.when(is_valid, rewrite_matches(value, _DIGIT + "+", replace_octets))


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code, any bank code letters and a valid mod-97 checksum."""

    def mod97(iban: Column) -> Column:
        rearranged = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        chars = F.regexp_extract_all(rearranged, F.lit("[0-9A-Z]"), 0)
        return F.aggregate(
            chars,
            F.lit(0),
            lambda acc, char: F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast(
                "int"
            )
            % 97,
        )

    def set_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.format_string("%02d", 98 - mod97(iban)), 3)

    zeroed = F.overlay(value, F.lit("00"), 3)
    permuted = rewrite_matches(
        zeroed, _DIGIT, lambda digits: _permute_digits(digits, F.lit(2), key)
    )
    return F.when(mod97(value) == 1, let(permuted, set_check_digits))


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Pseudonymize an email address, preserving the top-level domain, punctuation and case."""

    def get_alphabet(char: Column) -> Column:
        return F.filter(
            F.lit(_ALPHABETS), lambda alphabet: alphabet.contains(F.lower(char))
        )[0]

    def format_char(char: Column, rank: Column) -> Column:
        replacement = F.substr(get_alphabet(char), (rank + 1).cast("int"), F.lit(1))
        return F.when(char == F.lower(char), replacement).otherwise(
            F.upper(replacement)
        )

    def replace_chars(chars: Column) -> Column:
        ranks = F.transform(
            chars, lambda char: F.position(F.lower(char), get_alphabet(char)) - 1
        )
        radices = F.transform(chars, lambda char: F.length(get_alphabet(char)))
        return F.zip_with(chars, permute(ranks, radices, key), format_char)

    letters = "".join(_ALPHABETS)
    return rewrite_matches(
        value, rf"[{letters}{letters.upper()}](?=.*\.)", replace_chars
    )


def _pseudonymize_date(order: str, value: Column, key: Column) -> Column:
    """Pseudonymize a date, preserving the field order and the month format (number or name).

    A day above 12 stays above 12, since nothing else distinguishes day-first from month-first dates.
    """
    n_spans, span_days = _DAY_RADICES

    def permute_date(date: Column) -> Column:
        days = F.datediff(date, F.lit(_FIRST_DAY))
        return let(
            permute(
                F.array(F.floor(days / span_days), days % span_days),
                F.lit([n_spans, span_days]),
                key,
            ),
            lambda ranks: F.date_add(
                F.lit(_FIRST_DAY), (ranks[0] * span_days + ranks[1]).cast("int")
            ),
        )

    def replace_parts(parts: Column) -> Column:
        year, month, day = (parts[order.index(field)] for field in "ymd")
        name_pos = F.array_position(
            F.lit([name[:3] for name in _MONTHS]), F.left(month, F.lit(3))
        )
        date = F.concat_ws(
            "-",
            year,
            F.when(name_pos > 0, name_pos.cast("string")).otherwise(month),
            day,
        ).try_cast("date")

        def format_date(new_date: Column) -> Column:
            month_name = F.left(
                F.element_at(F.lit(_MONTHS), F.month(new_date)),
                F.when(month.isin(_MONTHS), 9).otherwise(3),
            )
            number_format = F.when(
                (name_pos > 0) | (F.length(F.concat(month, day)) < 4), "%d"
            ).otherwise("%02d")
            fields = {
                "y": F.year(new_date).cast("string"),
                "m": F.when(name_pos > 0, month_name).otherwise(
                    F.printf(number_format, F.month(new_date))
                ),
                "d": F.printf(number_format, F.day(new_date)),
            }
            return F.array(*(fields[field] for field in order))

        in_range = F.datediff(date, F.lit(_FIRST_DAY)).between(
            0, n_spans * span_days - 1
        )
        return F.when(
            in_range,
            let(
                cycle_walk(date, permute_date, lambda d: F.day(d) > len(_MONTHS)),
                format_date,
            ),
        )

    return rewrite_matches(value, "[0-9]+|[A-Za-z]+", replace_parts)


def _pseudonymize_ambiguous_date(value: Column, key: Column) -> Column:
    return F.coalesce(
        _pseudonymize_date("mdy", value, key), _pseudonymize_date("dmy", value, key)
    )


def _permute_digits(digits: Column, prefix_len: Column, key: Column) -> Column:
    """Permute an array of decimal digits, leaving the first ``prefix_len`` unchanged."""
    suffix = F.slice(digits, prefix_len + 1, F.size(digits))
    permuted = permute(suffix, F.array_repeat(F.lit(10), F.size(suffix)), key)
    return F.concat(F.slice(digits, 1, prefix_len), permuted.cast("array<string>"))


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(_DIGIT), 0)


_MONTH_PATTERN = (
    "(?:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS) + ")"
)
_ALPHANUMERIC_CHARS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"

# Countries whose IBANs end in a full four-character group, keyed by length. Only the length shows where these end.
_FULL_GROUP_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_PATTERN = "|".join(
    [
        *(
            rf"(?:{codes})\d\d(?: [0-9A-Z]{{4}}){{{length // 4 - 1}}}"
            for length, codes in _FULL_GROUP_IBAN_COUNTRIES.items()
        ),
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7} \d{1,4})",
    ]
)

# Exclude the last digit group from the match if it starts a date or an email address.
_DIGIT_GROUPS_PATTERN = (
    rf"[2-9]\d{{3}}(?:[ -]\d{{4}}){{4,}}{_END}(?![-./]\d\d?[-./]\d|\S{{0,255}}@)"
)

_EMAIL_PATTERN = rf"(?<![{_ALPHANUMERIC_CHARS}])[{_ALPHANUMERIC_CHARS}][{_ALPHANUMERIC_CHARS}._%+-]{{0,255}}+@[{_ALPHANUMERIC_CHARS}.-]{{1,255}}\.[A-Za-z]{{2,24}}"
_CARD_PATTERN = (
    rf"[2-9]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END}"
)
_SSN_PATTERN = rf"\d{{3}}-\d\d-\d{{4}}{_END}"
_IP_PATTERN = rf"(?<!\d\.)\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.\d){_END}"
_NANP_PHONE_PATTERN = (
    rf"(?:\+?1[ .-]?)?(?:\(\d{{3}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{_END}"
)
_YEAR_FIRST_DATE_PATTERN = r"\d{4}(?:-\d\d-|/\d\d?/|\.\d\d\.)\d\d?(?!\d)"
_DAY_FIRST_DATE_PATTERN = (
    rf"\d\d?\.\d\d?\.\d{{4}}{_END}|\d\d? {_MONTH_PATTERN},? \d{{4}}{_END}"
)
_AMBIGUOUS_DATE_PATTERN = (
    rf"\d\d?(?:/\d\d?/|-\d\d-)\d{{4}}{_END}|{_MONTH_PATTERN} \d\d?,? \d{{4}}{_END}"
)

# International numbers have 8 to 15 digits. After the eighth, stop at a space followed by another PII value.
_NEXT_PII_PATTERN = "|".join(
    [
        _EMAIL_PATTERN,
        rf"{_CARD_PATTERN}(?![ -]\d{{4}})",
        _SSN_PATTERN,
        _IP_PATTERN,
        _NANP_PHONE_PATTERN,
        _YEAR_FIRST_DATE_PATTERN,
        _DAY_FIRST_DATE_PATTERN,
        _AMBIGUOUS_DATE_PATTERN,
    ]
)
_PHONE_DIGIT_PATTERN = r"\)?[ .-]?\(?\d"
_INTERNATIONAL_PHONE_PATTERN = rf"\+[1-9](?:{_PHONE_DIGIT_PATTERN}){{7}}(?:(?! (?:{_NEXT_PII_PATTERN})){_PHONE_DIGIT_PATTERN}){{0,7}}{_END}"

# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiFormat(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN_PATTERN}){_END}", _pseudonymize_iban
    ),
    PiiFormat("card", _DIGIT_GROUPS_PATTERN, _pseudonymize_embedded_cards),
    PiiFormat("card", _CARD_PATTERN, _pseudonymize_card),
    PiiFormat("ssn", _SSN_PATTERN, _pseudonymize_ssn),
    PiiFormat("ip", _IP_PATTERN, _pseudonymize_ip_address),
    PiiFormat("phone", _NANP_PHONE_PATTERN, _pseudonymize_phone),
    PiiFormat("phone", _INTERNATIONAL_PHONE_PATTERN, _pseudonymize_phone),
    PiiFormat("date", _YEAR_FIRST_DATE_PATTERN, partial(_pseudonymize_date, "ymd")),
    PiiFormat("date", _DAY_FIRST_DATE_PATTERN, partial(_pseudonymize_date, "dmy")),
    PiiFormat("date", _AMBIGUOUS_DATE_PATTERN, _pseudonymize_ambiguous_date),
)

PII_KINDS = frozenset(fmt.kind for fmt in PII_FORMATS)


def pseudonymize_text(
    text: Column, key: str, kinds: Collection[str] = PII_KINDS
) -> Column:
    """Pseudonymize all valid PII of the given kinds. The key appears in the query plan, so protect event logs."""
    if not key or not kinds or not PII_KINDS.issuperset(kinds):
        raise InvalidOption(
            f"pseudonyms need a key and some of these kinds: {', '.join(sorted(PII_KINDS))}"
        )
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]

    def replace_match(value: Column) -> Column:
        pseudonyms = (
            F.when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"),
                fmt.pseudonym(value, F.lit(f"{fmt.kind}:{key}")),
            )
            for fmt in formats
        )
        return F.coalesce(*pseudonyms, value)

    combined_pattern = _START + "(?:" + "|".join(fmt.pattern for fmt in formats) + ")"
    rewritten = rewrite_matches(
        text, combined_pattern, lambda matches: F.transform(matches, replace_match)
    )
    return F.when(text.rlike("[0-9@]"), rewritten).otherwise(text)


def pseudonymize_documents(
    docs: DataFrame, key: str | None = None, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymize the ``text`` column without a shuffle, leaving all other columns unchanged.

    Nulls and texts with no valid PII pass through unchanged, and texts are never truncated.
    Duplicate rows produce identical output, and empty input produces an empty result.

    Args:
        docs: DataFrame with a ``text`` column.
        key: the secret key; defaults to the session setting ``SECRET_KEY_SETTING``. If neither is set, an extra
            scan derives a key from all raw texts, so pseudonyms are consistent only for this exact input.
        kinds: the PII kinds to replace.
    """
    key = (
        key
        or docs.sparkSession.conf.get(SECRET_KEY_SETTING, None)
        or _compute_corpus_digest(docs)
    )
    return docs.withColumn("text", pseudonymize_text(F.col("text"), key, kinds))


def _compute_corpus_digest(docs: DataFrame) -> str:
    """Sum each of three 60-bit SHA-256 slices over all texts. The result is independent of order and partitioning."""
    digest = F.sha2("text", 256)
    sums = (
        F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20, 0)"))
        for start in (1, 16, 31)
    )
    return ":".join(map(str, docs.agg(*sums).first()))
