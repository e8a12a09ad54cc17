"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates, addresses and keys are found by pattern, validated, and
replaced through a keyed Feistel permutation of the values of their own
format.  Equal values get equal pseudonyms in every document, different values
get different ones, and a card number stays a valid card number.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is looked for; the first alternative that fits at a place wins.
PATTERNS = {
    # Parts of an address are at most 64, 63 and, all labels together, 253 characters long.
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,126}+(?!\.?[A-Za-z0-9-])",
    "secret": r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[\w/+-]{8,}+",
    "access_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w/-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d)(?![\w/-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)",
    "national_id": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w])\d(?:[ -]?\d){12,18}(?!\w)",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Every pattern needs one of these characters; most texts have none.
_HINT = r"[0-9@=:]"

# Alphabets that are permuted apart: (symbols, size of the alphabet).
_CLASSES = (("0-9", 10), ("a-z", 26), ("A-Z", 26))
_BASE_26 = "0123456789abcdefghijklmnop"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_HALF = 12

# Longer values are permuted in pieces of this many characters.
_PIECE = 64

# Dates from 1900 to 2099.
_FIRST_YEAR, _MONTHS = 1900, 2400


def _feistel(left: Column, right: Column, n_left: Column, n_right: Column, key: str, tweak: Column) -> Column:
    """Permute the pairs (0..n_left-1, 0..n_right-1): each round adds a keyed
    hash of one half to the other."""

    def hashed(i, half):
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(pair, i):
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, F.pmod(pair["l"] + hashed(i, pair["r"]) % n_left, n_left)).otherwise(pair["l"]).alias("l"),
            F.when(odd, pair["r"]).otherwise(F.pmod(pair["r"] + hashed(i, pair["l"]) % n_right, n_right)).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(8)), start, turn)


def _permuted_symbols(symbols: Column, base: int, key: str, tweak: Column) -> Column:
    """Permute a string over one alphabet, in pieces of at most 24 symbols."""
    numeric = symbols if base == 10 else F.translate(F.lower(symbols), _LETTERS, _BASE_26)
    length = F.char_length(symbols)

    def piece(i):
        part = F.substr(numeric, (i * 2 * _HALF + 1).cast("int"), F.lit(2 * _HALF))
        size = F.char_length(part)
        n_left = F.ceil(size / 2).cast("int")
        n_right = size - n_left
        number = lambda s: F.coalesce(F.conv(s, base, 10).cast("long"), F.lit(0).cast("long"))
        count = lambda n: F.round(F.pow(F.lit(float(base)), n)).cast("long")
        pair = _feistel(
            number(F.substr(part, F.lit(1), n_left)), number(F.substr(part, n_left + 1, n_right)),
            count(n_left), count(n_right), key, F.concat_ws("|", tweak, F.lit(base), size, i))
        text = lambda v, n: F.lpad(F.lower(F.conv(v.cast("string"), 10, base)), n, F.lit("0"))
        return F.transform(F.array(pair), lambda p: F.concat(text(p["l"], n_left), text(p["r"], n_right)))[0]

    whole = F.array_join(F.transform(F.sequence(F.lit(0), F.floor((length - 1) / (2 * _HALF)).cast("int")), piece), "")
    out = whole if base == 10 else F.translate(whole, _BASE_26, _LETTERS)
    return F.when(length > 0, out).otherwise("")


def permute_characters(value: Column, key: str, tweak: Column) -> Column:
    """Permute the digits, small and capital letters of a value, each among
    themselves; all other characters stay in place."""
    pieces = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return F.array_join(F.transform(pieces, lambda piece, i: _permuted_piece(
        piece, key, F.when(i == 0, tweak).otherwise(F.concat_ws("|", tweak, i)))), "")


def _permuted_piece(value: Column, key: str, tweak: Column) -> Column:
    only = lambda v, symbols: F.regexp_replace(v, f"[^{symbols}]", "")
    pieces = F.array(*(
        F.upper(p) if symbols == "A-Z" else p
        for symbols, base in _CLASSES
        for p in [_permuted_symbols(only(value, symbols), base, key, F.concat(tweak, F.lit(symbols)))]
    ))

    def rebuilt(new):
        def character(i):
            c = F.substr(value, i, F.lit(1))
            out = c
            for k, (symbols, _) in enumerate(_CLASSES):
                at = F.char_length(only(F.substr(value, F.lit(1), i), symbols))
                out = F.when(c.rlike(f"[{symbols}]"), F.substr(new[k], at, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(value)), character), "")

    return F.transform(F.array(pieces), rebuilt)[0]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    n = F.char_length(digits)

    def worth(i):
        d = F.substr(digits, i, F.lit(1)).cast("int")
        return F.when((n - i) % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), n), worth), F.lit(0), lambda a, x: a + x)


def _card(value: Column, key: str) -> Column:
    """A valid card number becomes another valid one; other numbers stay."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substr(digits, F.lit(1), F.char_length(digits) - 1)

    def with_check(body):
        check = F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
        new = F.concat(body, check)
        place = lambda i: F.char_length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(value)), lambda i: F.when(
            F.substr(value, i, F.lit(1)).rlike("[0-9]"), F.substr(new, place(i), F.lit(1))
        ).otherwise(F.substr(value, i, F.lit(1)))), "")

    permuted = _permuted_symbols(body, 10, key, F.lit("card"))
    return F.when(_luhn_sum(digits) % 10 == 0, F.transform(F.array(permuted), with_check)[0]).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    """An IPv4 address becomes another one; impossible ones stay."""
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, F.lit("ip"))
    text = lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)
    return F.when(F.array_max(part) <= 255, F.transform(F.array(pair), text)[0]).otherwise(value)


def _permuted_day(month: Column, day: Column, first: int, last: int, key: str) -> Column:
    """Permute the dates whose day of the month is from ``first`` to ``last``;
    ``month`` counts from January 1900.  A result that no calendar has, such as 30
    February, is permuted again."""
    n_days = last - first + 1

    def exists(pair):
        start = F.make_date((_FIRST_YEAR + F.floor(pair["l"] / 12)).cast("int"), (pair["l"] % 12 + 1).cast("int"), F.lit(1))
        return pair["r"] + first <= F.dayofmonth(F.last_day(start))

    def once(pair):
        return _feistel(pair["l"], pair["r"], F.lit(_MONTHS), F.lit(n_days), key, F.lit(f"date {first}"))

    start = F.struct(month.cast("long").alias("l"), (day - first).cast("long").alias("r"))
    walk = lambda pair, i: F.when((i > 1) & exists(pair), pair).otherwise(once(pair))
    return F.aggregate(F.sequence(F.lit(1), F.lit(12)), start, walk)


def _date(value: Column, key: str) -> Column:
    """A date from 1900 to 2099 becomes another one in the same notation;
    impossible dates stay.

    With slashes, 03/04 may be a day in March or in April.  Such dates are permuted
    among themselves, and so are those that can only be month-first or only
    day-first, so different dates stay different however they are read."""
    number = lambda start, size: F.substr(value, F.lit(start), F.lit(size)).cast("int")
    two = lambda n: F.lpad(n.cast("string"), 2, "0")
    valid = lambda notation: F.try_to_date(value, notation).isNotNull()

    def written(year, month, day, first, last, text):
        pair = _permuted_day((year - _FIRST_YEAR) * 12 + month - 1, day, first, last, key)
        return F.transform(F.array(pair), lambda p: text(
            (F.floor(p["l"] / 12) + _FIRST_YEAR).cast("string"), two(p["l"] % 12 + 1), two(p["r"] + first)))[0]

    month_first = lambda y, m, d: F.concat_ws("/", m, d, y)
    day_first = lambda y, m, d: F.concat_ws("/", d, m, y)
    iso = written(number(1, 4), number(6, 2), number(9, 2), 1, 31, lambda *parts: F.concat_ws("-", *parts))
    year, a, b = number(7, 4), number(1, 2), number(4, 2)
    return (
        F.when(value.contains("-"), F.when(valid("yyyy-MM-dd"), iso).otherwise(value))
        .when(a.between(1, 12) & b.between(1, 12), written(year, a, b, 1, 12, month_first))
        .when(valid("MM/dd/yyyy"), written(year, a, b, 13, 31, month_first))
        .when(valid("dd/MM/yyyy"), written(year, b, a, 13, 31, day_first))
        .otherwise(value)
    )


def _pseudonym(value: Column, key: str) -> Column:
    whole = lambda name: value.rlike(f"^(?:{PATTERNS[name]})$")
    prefixed = lambda head: F.concat(
        F.regexp_extract(value, head, 0),
        permute_characters(F.regexp_replace(value, head, ""), key, F.lit("text")))
    domain = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)
    address = F.substr(value, F.lit(1), F.char_length(value) - F.char_length(domain))
    return (
        F.when(value.contains("@"), F.concat(permute_characters(address, key, F.lit("text")), domain))
        .when(whole("access_key"), prefixed("^AKIA"))
        .when(whole("ip"), _ip(value, key))
        .when(whole("date"), _date(value, key))
        .when(whole("phone"), prefixed(r"^(\+\d{1,3})?"))
        .when(whole("national_id"), permute_characters(value, key, F.lit("text")))
        .when(whole("card"), _card(value, key))
        .otherwise(prefixed(r"^\w+\s*[=:]\s*[\"']?"))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and
    ``n_replaced`` (long), the number of values that changed.

    Replaced are e-mail addresses, phone numbers, card numbers with a valid
    check digit, IPv4 addresses, national ids, dates and keys or passwords.
    Whoever holds ``key`` can undo the permutation, so keep it secret; the
    same key links values across runs.  Null texts stay null with 0 replaced.
    """
    found = documents.select(
        "*", F.when(F.col("text").rlike(_HINT), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))).alias("_found"))
    new = found.select("*", F.when(F.size("_found") > 0, F.transform(
        "_found", lambda v: _pseudonym(v, key))).alias("_new"))
    between = F.split("text", _ANY, -1)
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(F.zip_with(
        between, F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return new.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in documents.columns),
        F.when(F.col("_new").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))
