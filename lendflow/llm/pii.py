"""Pseudonyms for personal data that keep its format, so that equal values stay linked across documents.

Email addresses, card numbers, phone numbers, IPv4 addresses, social security numbers, dates and keys or passwords are
found by pattern; card numbers must pass their check digit and dates must exist. Each value is then permuted by a keyed
Feistel network within its own format: digits stay digits, letters stay letters of their case, a card number gets a
right check digit and a date becomes another date. The permutation is one-to-one, so two values never share a pseudonym,
and whoever holds the key could undo it. Separators take no part: one number written in two ways stays one number.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-])"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PHONE = r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|\+\d{9,15}(?!\w)"
#: What stands between the name of a secret and its value, as in "token": "...", TOKEN = '...' and token := ...
ASSIGNED = r"[\"']?[ \t]*[=:]{1,2}>?[ \t]*"
QUOTED = r"""(?:"[^"\r\n]+"|'[^'\r\n]+')[^\s,;:)}\]>]*"""
NAMED_SECRET = rf"(?i:password|passwd|secret|api[_-]?key|access[_-]?key|token){ASSIGNED}(?:{QUOTED}|[^\s]+)"
HEX_KEY = r"(?<!\w)(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}(?!\w)"
SECRET = rf"{NAMED_SECRET}|(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)|{HEX_KEY}"
#: The reference to a group in CARD counts groups of the whole pattern, so CARD comes first.
ANY = "|".join([CARD, EMAIL, SECRET, IP, DATE, SOCIAL, PHONE])
#: Signs without which a text holds none of them; most texts are done after this quick look.
HINT = "[0-9@=:]|AKIA"

#: Days that a date is permuted within: 1900-01-01 to 2099-12-31, 17 * 4297 of them.
FIRST_DAY, WEEKS, DAYS = "1900-01-01", 17, 4297
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}


def _random(key: str, step: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), step, other), 256)


def _shifted(half: Column, random: Column) -> Column:
    """Each digit or letter moved on within its kind; other characters stay."""

    def moved(char: Column, at: Column) -> Column:
        by = F.conv(F.substring(random, at % 61 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(char)

        def within(first: int, size: int) -> Column:
            return F.chr(first + (code - first + by) % size)

        return (
            F.when(char.between("0", "9"), within(48, 10))
            .when(char.between("a", "z"), within(97, 26))
            .when(char.between("A", "Z"), within(65, 26))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.regexp_extract_all(half, F.lit("(?s)."), 0), moved), "")


def permuted_text(value: Column, key: str) -> Column:
    """A keyed one-to-one permutation of all texts that have the same kinds of characters at the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        halves,
        lambda pair, step: F.struct(pair["b"].alias("a"), _shifted(pair["a"], _random(key, step, pair["b"])).alias("b")),
        lambda pair: F.concat(pair["a"], pair["b"]),
    )


def permuted_pair(a: Column, b: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of all pairs of numbers with 0 <= a < sizes[0] and 0 <= b < sizes[1], as struct (a, b)."""

    def moved(number: Column, other: Column, step: Column, size: int) -> Column:
        return (number + F.conv(F.substring(_random(key, step, other), 1, 12), 16, 10).cast("long")) % size

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")),
        lambda pair, step: F.struct(
            F.when(step % 2 == 1, moved(pair["a"], pair["b"], step, sizes[0])).otherwise(pair["a"]).alias("a"),
            F.when(step % 2 == 0, moved(pair["b"], pair["a"], step, sizes[1])).otherwise(pair["b"]).alias("b"),
        ),
    )


def _signs_only(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _in_format_of(value: Column, signs: Column) -> Column:
    """``signs`` with the separators of ``value`` between them."""
    return F.aggregate(
        F.regexp_extract_all(value, F.lit("(?s)."), 0),
        F.struct(F.lit("").alias("done"), signs.alias("left")),
        lambda state, char: F.when(
            char.rlike("[0-9A-Za-z]"),
            F.struct(
                F.concat(state["done"], F.substring(state["left"], 1, 1)).alias("done"),
                F.substring(state["left"], F.lit(2), F.length(state["left"])).alias("left"),
            ),
        ).otherwise(F.struct(F.concat(state["done"], char).alias("done"), state["left"].alias("left"))),
        lambda state: state["done"],
    )


def _card(value: Column, key: str) -> Column:
    digits = _signs_only(value)
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    whole = F.filter(
        F.transform(F.array(*[F.lit(str(d)) for d in range(10)]), lambda last: F.concat(body, last)),
        lambda number: F.call_function("luhn_check", number),
    )
    return F.when(F.call_function("luhn_check", digits), _in_format_of(value, F.get(whole, F.lit(0)))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits change; a country code before them stays."""
    digits = _signs_only(value)
    code = F.greatest(F.length(digits) - 10, F.lit(0))
    number = permuted_text(F.substring(digits, code + 1, F.lit(10)), key)
    return _in_format_of(value, F.concat(F.substring(digits, F.lit(1), code), number))


def _email(value: Column, key: str) -> Column:
    """Name and domain change; the top-level domain stays."""
    head = F.regexp_extract(value, r"^(.*)\.[^.]+$", 1)
    return F.concat(_in_format_of(head, permuted_text(_signs_only(head), key)), F.regexp_extract(value, r"(\.[^.]+)$", 1))


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda octet: octet.cast("long"))
    pair = permuted_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key)
    octets = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.shiftright(p["a"], 8), p["a"] % 256, F.shiftright(p["b"], 8), p["b"] % 256
    ))
    return octets[0]


def _date(value: Column, key: str) -> Column:
    found = value
    for sign, layout in DATE_FORMATS.items():
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(layout))), F.lit(FIRST_DAY).cast("date"))
        pair = permuted_pair(F.floor(day / DAYS), day % DAYS, (WEEKS, DAYS), key)
        other = F.transform(F.array(pair), lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS + p["b"]).cast("int")))
        written = F.date_format(other[0], layout)
        found = F.when(value.contains(sign) & day.between(0, WEEKS * DAYS - 1), written).otherwise(found)
    return found


def _secret(value: Column, key: str) -> Column:
    """Name and quotes stay and take no part, so a key has one pseudonym with and without them."""
    name = F.regexp_extract(value, rf"^([A-Za-z_-]+{ASSIGNED}[\"']?)", 1)
    rest = F.substring(value, F.length(name) + 1, F.length(value))
    end = F.regexp_extract(rest, r"([\"'][,.;:)}\]>]*)$", 1)
    secret = F.substring(rest, F.lit(1), F.length(rest) - F.length(end))
    return F.concat(name, permuted_text(secret, key), end)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a number that fails its check and a date that doesn't exist stay."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(whole(SECRET), _secret(value, key))
        .when(value.contains("@"), _email(value, key))
        .when(whole(IP), _ip(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(CARD), _card(value, key))
        .when(whole(SOCIAL), _in_format_of(value, permuted_text(_signs_only(value), key)))
        .otherwise(_phone(value, key))
    )


def personal_values(text: Column) -> Column:
    """All values in a text that look like personal data, in order, as array<string>; null text gives null."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), 0)).otherwise(
        F.when(text.isNotNull(), F.array().cast("array<string>"))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """The text with every personal value replaced by its pseudonym; all other text, "" and null stay as they are."""
    pseudonyms = F.transform(F.regexp_extract_all(text, F.lit(ANY), 0), lambda value: pseudonym(value, key))
    joined = F.zip_with(
        F.split(text, ANY, -1), pseudonyms, lambda before, value: F.concat(before, F.coalesce(value, F.lit("")))
    )
    return F.when(text.rlike(HINT) & text.rlike(ANY), F.array_join(joined, "")).otherwise(text)
