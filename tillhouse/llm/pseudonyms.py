"""Replacing personal data with pseudonyms of the same format.

Each value is validated, read as a vector of digits in mixed bases, put through a keyed Feistel network and written
back in its own layout. That is a permutation: equal values stay equal across documents and runs, different values
stay different, a card number keeps its checksum and a date stays a real date. It needs no table of values and no
shuffle, and uses only built-in functions.

The key becomes a literal in the query plan, so keep plans and event logs as private as the key. Like any random
permutation, this one leaves a value unchanged with a chance of one in the number of values of its format.
"""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    instr,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    to_char,
    transform,
    upper,
    when,
    zip_with,
)

from tillhouse.functions.columns import let
from tillhouse.operators.frames import with_computed
from tillhouse.workspace import unique_name

FEISTEL_ROUNDS = 10

# A character of a mailbox name is replaced by one of the same alphabet.
ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz",
    "0123456789",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)

# The years 1900 to 2099 have exactly 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
DAY_BASES = (17, 4297)
# Two in five days could be taken for a month, so fewer than one walk in 10**27 would need more steps than this.
_MAX_CYCLE_WALK_STEPS = 128

_LOCAL_PART_CHAR = r"[A-Za-z0-9À-ÖØ-öø-ÿ._%+-]"
_NUMBER_START = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_NUMBER_END = r"(?![A-Za-z0-9]|\.[0-9])"
_GROUPED_DIGITS = r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DAY_ABOVE_TWELVE = r"(?:1[3-9]|[23]\d)"
_IBAN_PREFIX = r"[A-Z]{2}(?!0[01]|99)\d\d"
_IBAN_GROUPS = r" [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){2,6}(?: \d{1,3}(?![-/]))?"

# What each layout of a date looks like. The first that fits counts, so with slashes the month leads wherever it can.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "dd/MM/yyyy": rf"{_DAY_ABOVE_TWELVE}/\d\d/\d{{4}}",
    "d/M/yyyy": rf"{_DAY_ABOVE_TWELVE}/\d/\d{{4}}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, \d{{4}}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} \d{{4}}",
}

# Takes a tweak, an array of digits and an array of their bases, and gives the permuted digits.
Permutation = Callable[[Column, Column, Column], Column]


def feistel(
    key: str, tweak: Column, digits: Column, bases: Column, inverse: bool = False
) -> Column:
    """Permute an array of digits, each below its base. Every `tweak` gives another permutation.

    The even and the odd places are the network's two halves. A round adds to one half, modulo the bases, a keyed
    hash of the other half. Results are therefore always in range, with no need to try again.
    """
    secret = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds, sign = (
        (list(range(FEISTEL_ROUNDS))[::-1], -1)
        if inverse
        else (list(range(FEISTEL_ROUNDS)), 1)
    )

    def run(known_bases: Column) -> Column:
        def one_round(state: Column, round_no: Column) -> Column:
            other_half = F.filter(
                state, lambda _digit, place: (place + round_no) % 2 == 1
            ).cast("array<string>")

            def shifted(seed: Column, digit: Column, place: Column) -> Column:
                draw = conv(
                    sha2(concat_ws(":", seed, place), 256).substr(1, 15), 16, 10
                ).cast("long")
                moved = pmod(digit + sign * draw, known_bases[place])
                return when((place + round_no) % 2 == 0, moved).otherwise(digit)

            return let(
                concat_ws(":", secret, tweak, size(state), round_no, other_half),
                lambda seed: transform(
                    state, lambda digit, place: shifted(seed, digit, place)
                ),
            )

        return aggregate(lit(rounds), digits.cast("array<long>"), one_round)

    return let(bases, run)


def _pseudonymise_email(value: Column, permute: Permutation) -> Column:
    """The mailbox name changes, whatever its case. Its punctuation and the domain stay."""
    letters = split(substring_index(value, "@", 1), "")
    domain = substring_index(value, "@", -1)

    def alphabet_of(letter: Column) -> Column:
        return coalesce(
            *[when(lit(known).contains(lower(letter)), known) for known in ALPHABETS],
            letter,
        )

    def respell(alphabets: Column) -> Column:
        digits = zip_with(
            alphabets,
            letters,
            lambda alphabet, letter: instr(alphabet, lower(letter)) - 1,
        )
        moved = permute(
            lower(domain),
            digits,
            transform(alphabets, lambda alphabet: length(alphabet)),
        )
        spelt = zip_with(
            alphabets,
            moved,
            lambda alphabet, digit: alphabet.substr(digit.cast("int") + 1, lit(1)),
        )
        return zip_with(
            letters,
            spelt,
            lambda old, new: when(old == lower(old), new).otherwise(upper(new)),
        )

    return concat_ws(
        "", let(transform(letters, alphabet_of), respell), lit("@"), domain
    )


def _pseudonymise_date(value: Column, permute: Permutation) -> Column:
    """Any real day from 1900 to 2099 becomes another, the same one in all layouts.

    The network is applied again until the day of the month is above 12 exactly if the original's is (cycle walking:
    Black and Rogaway, 2002). A pseudonym thus shows which number is the day, or can be read both ways, as it did.
    """
    layout = coalesce(
        *[
            when(value.rlike(rf"\A{shape}\z"), name)
            for name, shape in DATE_LAYOUTS.items()
        ]
    )

    def permuted(day: Column) -> Column:
        number = datediff(day, lit(FIRST_DAY))
        base = DAY_BASES[1]
        moved = permute(
            lit("date"),
            array(floor(number / base), number % base),
            lit(list(DAY_BASES)),
        )
        return date_add(
            lit(FIRST_DAY),
            let(moved, lambda digits: digits[0] * base + digits[1]).cast("int"),
        )

    def other_day(day: Column) -> Column:
        def step(reached: Column, _number: Column) -> Column:
            arrived = (dayofmonth(reached) > 12) == (dayofmonth(day) > 12)
            return when(arrived, reached).otherwise(permuted(coalesce(reached, day)))

        new_day = aggregate(
            sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)), lit(None).cast("date"), step
        )
        return when(
            day.between(FIRST_DAY, LAST_DAY),
            to_char(new_day.cast("timestamp_ntz"), layout),
        )

    return let(call_function("try_to_date", value, layout), other_day)


def _pseudonymise_ip_address(value: Column, permute: Permutation) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    moved = permute(lit("ip"), octets, lit([256] * 4))
    return when(array_max(octets) < 256, concat_ws(".", moved.cast("array<string>")))


def _pseudonymise_ssn(value: Column, permute: Permutation) -> Column:
    """Areas run from 001 to 899 without 666, and neither the group nor the serial number is zero."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))

    def written(digits: Column) -> Column:
        new_area = digits[0] + when(digits[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    digits = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(valid, let(permute(lit("ssn"), digits, lit([898, 99, 9999])), written))


def _pseudonymise_long_number(
    value: Column, permute: Permutation, passes_luhn: bool
) -> Column:
    """The first digit stays, and the last is chosen so that the Luhn sum does: cards stay valid, and others invalid."""

    def replace(digits: Column) -> Column:
        def completed(body: Column) -> Column:
            return array_append(
                body, pmod(_luhn_sum(digits) - _luhn_sum(array_append(body, 0)), 10)
            )

        body = _permute_suffix(
            F.slice(digits, 1, size(digits) - 1), lit(1), "card", permute
        )
        return when(
            (_luhn_sum(digits) % 10 == 0) == passes_luhn,
            _replace_digits(value, let(body, completed)),
        )

    return let(_extract_digits(value), replace)


def _pseudonymise_iban(value: Column, permute: Permutation) -> Column:
    """Letters stay, and the check digits are chosen so that the remainder does: a valid IBAN gives a valid one.

    One that is printed in groups is replaced even if it is mistyped, because its groups could hide a card number.
    """

    def completed(digits: Column) -> Column:
        unchecked = _replace_digits(
            value, concat(lit([0, 0]), F.slice(digits, 3, size(digits)))
        )
        check = pmod(_iban_remainder(value) - _iban_remainder(unchecked) - 2, 97) + 2
        return overlay(unchecked, format_string("%02d", check), 3)

    moved = _permute_suffix(_extract_digits(value), lit(2), "iban", permute)
    return when(
        value.contains(" ") | (_iban_remainder(value) == 1), let(moved, completed)
    )


def _iban_remainder(value: Column) -> Column:
    """Modulo 97, with the first four characters moved to the end, and the letters read as 10 to 35."""

    def appended(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(F.replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), appended)


def _pseudonymise_phone_number(value: Column, permute: Permutation) -> Column:
    """The country code stays: one digit in zones 1 and 7, and at most three elsewhere."""
    kept = when(~value.startswith("+"), 0).when(value.rlike(r"^\+[17]"), 1).otherwise(3)
    return _replace_digits(
        value, _permute_suffix(_extract_digits(value), kept, "phone", permute)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced in turn, and everything between them left in place."""
    return concat_ws(
        "",
        zip_with(
            split(value, r"\d"), digits, lambda gap, digit: concat_ws("", gap, digit)
        ),
    )


def _permute_suffix(
    digits: Column, kept: Column, tweak: str, permute: Permutation
) -> Column:
    count = size(digits) - kept
    moved = permute(
        lit(tweak), F.slice(digits, kept + 1, count), array_repeat(lit(10), count)
    )
    return concat(F.slice(digits, 1, kept), moved)


def _luhn_sum(digits: Column) -> Column:
    def weighted(digit: Column, from_right: Column) -> Column:
        return (
            when(from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reverse(digits), weighted),
        lit(0).cast("long"),
        lambda total, add: total + add,
    )


@dataclass(frozen=True)
class PiiFormat:
    """What a kind of value looks like, what may stand around it, and its pseudonym, which is null if it is invalid."""

    shape: str
    replace: Callable[[Column, Permutation], Column]
    before: str = _NUMBER_START
    after: str = _NUMBER_END


PII_FORMATS = {
    "email": PiiFormat(
        rf"{_LOCAL_PART_CHAR}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymise_email,
        f"(?<!{_LOCAL_PART_CHAR})",
        "",
    ),
    "date": PiiFormat(
        "|".join(DATE_LAYOUTS.values()), _pseudonymise_date, after=r"(?!\.?\d)"
    ),
    "ip": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "iban": PiiFormat(
        rf"{_IBAN_PREFIX}(?:[A-Z0-9]{{11,30}}|{_IBAN_GROUPS})", _pseudonymise_iban
    ),
    "card": PiiFormat(
        rf"\d{{13,19}}|{_GROUPED_DIGITS}",
        partial(_pseudonymise_long_number, passes_luhn=True),
    ),
    # Account numbers and mistyped cards identify people as well as valid cards do.
    "account": PiiFormat(
        rf"\d{{15,19}}|{_GROUPED_DIGITS}",
        partial(_pseudonymise_long_number, passes_luhn=False),
    ),
    "phone": PiiFormat(
        r"(?:\+[1-9]\d{0,2}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\d){7,14}",
        _pseudonymise_phone_number,
    ),
}


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Every row with pseudonyms in its `text`, plus `n_replaced` and the `replaced_kinds` in text order.

    `kinds` chooses among `FORMATS`. What only looks like one of them, such as February 30 or the address 1.2.3.999,
    stays as it is. A null text stays null, with nothing replaced. Rows do not affect each other, so repeated rows get
    equal results and an empty table an empty one. Other columns pass through, unless a new column has their name.
    """
    return _replace_pii(docs, key, kinds, inverse=False)


def restore(
    docs: DataFrame, key: str, kinds: Collection[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Undo `pseudonymise`, given the same key and kinds. Only leading zeros in dates and IP addresses can differ."""
    return _replace_pii(docs, key, kinds, inverse=True)


def _replace_pii(
    docs: DataFrame, key: str, kinds: Collection[str], inverse: bool
) -> DataFrame:
    if not key or not kinds or not set(kinds) <= PII_FORMATS.keys():
        raise ValueError(
            f"A key is required, and one or more of these kinds: {', '.join(PII_FORMATS)}"
        )
    formats = {kind: form for kind, form in PII_FORMATS.items() if kind in kinds}
    pattern = "|".join(
        f"{form.before}(?:{form.shape}){form.after}" for form in formats.values()
    )
    permute = partial(feistel, key, inverse=inverse)

    def piece(text: Column, kind: str | None) -> Column:
        return when(
            text.isNotNull(),
            struct(text.alias("text"), lit(kind).cast("string").alias("kind")),
        )

    def replacement(value: Column) -> Column:
        attempts = [
            when(
                value.rlike(rf"\A(?:{form.shape})\z"),
                let(form.replace(value, permute), partial(piece, kind=kind)),
            )
            for kind, form in formats.items()
        ]
        return coalesce(*attempts, piece(value, None))

    def spliced(pieces: Column) -> Column:
        parts = zip_with(
            split("text", pattern),
            pieces["text"],
            lambda gap, new: concat_ws("", gap, new),
        )
        return struct(
            concat_ws("", parts).alias("text"),
            array_compact(pieces["kind"]).alias("kinds"),
        )

    name = unique_name("rewritten")
    rewritten = let(
        transform(regexp_extract_all("text", lit(pattern), 0), replacement), spliced
    )
    found = coalesce(col(name)["kinds"], array().cast("array<string>"))
    results = {
        "text": coalesce(col(name)["text"], "text"),
        "n_replaced": size(found).cast("long"),
        "replaced_kinds": found,
    }
    # Every format needs a digit or an at sign, and looking for those is much cheaper than trying all formats.
    worth_trying = col("text").rlike("[0-9@]")
    return (
        with_computed(docs, **{name: when(worth_trying, rewritten)})
        .withColumns(results)
        .drop(name)
    )
