"""Personal data replaced by keyed pseudonyms of the same format.

E-mail addresses, phone numbers, IBANs, payment cards, social security numbers, IPv4 addresses
and dates are checked first (check digits, octets, calendar) and then permuted within
their own format by Feistel rounds under a secret key. A permutation never maps two values
to one, and equal values get equal pseudonyms in every document, so links survive.
Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d\.[01]\d\.(?:19|20)\d\d|[01]\d/[0-3]\d/(?:19|20)\d\d)(?![\w/-])"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
# With a country code in any grouping or none; else by area code, with a leading zero, or in Spanish groups.
# Numbers in groups of three, as quantities are written, and rows of years are none.
PHONE = (
    r"(?:\+[1-9](?:(?: ?\(|\) ?|[ ./-])?\d){7,14}(?![\w-])"
    r"|(?<![\w+.-])(?:\(\d{2,4}\) ?\d{3,4}|\d{3}[ .-]\d{3})[ .-]\d{4}(?![\w-])"
    r"|(?<![\w+.-])(?!(?<=\d )\d{3}(?: \d{3})+(?![\w-]))(?=\(?0(?:(?:\) ?|[ ./-])?\d){7,11}(?![\w-]))(?:\(0\d{1,4}\) ?|0\d{1,4}[ ./-])\d{2,8}(?:[ .-]\d{2,8}){0,4}(?![\w-])"
    r"|(?<![\w+.-])(?!\d+(?: \d{3}){3})[6-9]\d{1,2}(?: \d{2,3}){3}(?![\w-]))"
)
# Country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Countries by the length of their IBANs.
IBANS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IBAN = r"(?=[A-Z]{2}\d\d)(?:" + "|".join(rf"(?:{c.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBANS.items()) + r")(?!\w)"
# The two shared conditions let a search pass over ordinary words quickly.
ANY = rf"(?<!\w)(?:{EMAIL}|{IBAN}|(?=[+(\d])(?:{'|'.join([IPV4, DATE, SSN, CARD, PHONE])}))"

DATE_FORMATS = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy"]
FIRST_DAY = "1900-01-01"
DAYS = (270, 270)  # dates are permuted within 72,900 days from FIRST_DAY, about 200 years


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _keyed(key: str, *parts: Column | str) -> Column:
    """60 pseudo-random bits that depend on the key and all parts."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permuted(number: Column, high: int, low: int, key: str, kind: str) -> Column:
    """A permutation of 0 .. high * low - 1: two digits of mixed radix, each shifted in turn by the other."""
    start = F.struct(F.floor(number / low).cast("long").alias("high"), F.pmod(number, F.lit(low)).cast("long").alias("low"))

    def turn(state: Column, step: Column) -> Column:
        odd = step % 2 == 1
        return F.struct(
            F.when(odd, F.pmod(state["high"] + _keyed(key, kind, step, state["low"]), F.lit(high))).otherwise(state["high"]).cast("long").alias("high"),
            F.when(odd, state["low"]).otherwise(F.pmod(state["low"] + _keyed(key, kind, step, state["high"]), F.lit(low))).cast("long").alias("low"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["high"] * low + s["low"])


def _shifted(text: Column, *tweak: Column | str, key: str) -> Column:
    """``text`` with every letter and digit moved within its own kind by a keyed amount."""

    def move(at: Column) -> Column:
        char = F.substr(text, at, F.lit(1))
        code, by = F.ascii(char), _keyed(key, at, *tweak)
        return (
            F.when(char.rlike("[0-9]"), F.chr(48 + F.pmod(code - 48 + by, F.lit(10))))
            .when(char.rlike("[a-z]"), F.chr(97 + F.pmod(code - 97 + by, F.lit(26))))
            .when(char.rlike("[A-Z]"), F.chr(65 + F.pmod(code - 65 + by, F.lit(26))))
            .otherwise(char)
        )

    return F.when(text == "", text).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), move), ""))


def _permuted_text(text: Column, key: str, kind: str) -> Column:
    """A permutation of the texts with the same letters-and-digits pattern, by halves."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("left"), F.substr(text, half + 1).alias("right"))

    def turn(state: Column, step: Column) -> Column:
        return F.struct(state["right"].alias("left"), _shifted(state["left"], kind, step, state["right"], key=key).alias("right"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["left"], s["right"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(layout: Column, digits: Column, kind: str = "0-9") -> Column:
    """``layout`` with its digits (or characters of another ``kind``) replaced, in order, by ``digits``."""
    def fill(new: Column) -> Column:
        def place(at: Column) -> Column:
            char = F.substr(layout, at, F.lit(1))
            before = F.regexp_replace(F.substr(layout, F.lit(1), at), f"[^{kind}]", "")
            return F.when(char.rlike(f"[{kind}]"), F.substr(new, F.length(before), F.lit(1))).otherwise(char)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(layout)), place), "")

    return _once(digits, fill)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; digits whose place from the right (0 first) leaves ``doubled`` modulo 2 count twice."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == doubled, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """Another valid card number with the same first digit; not a card if its check digit is wrong."""
    def renumbered(digits: Column) -> Column:
        inner = F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permuted_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
        full = _once(inner, lambda new: F.concat(new, F.pmod(-_luhn_sum(new, 0), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _refilled(value, full)).otherwise(value)

    return _once(_digits(value), renumbered)


def _modulo_97(text: Column) -> Column:
    """The remainder of ``text`` read as a number in which A is 10 and Z is 35."""
    def add(rest: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.filter(F.split(text, ""), lambda char: char != ""), F.lit(0), add)


def _iban(value: Column, key: str) -> Column:
    """Another valid IBAN of the same country; not an IBAN if its check digits are wrong."""
    def renumbered(plain: Column) -> Column:
        country, check, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(3), F.lit(2)), F.substr(plain, F.lit(5))
        full = _once(_permuted_text(account, key, "iban"), lambda new: F.concat(
            country, F.lpad((98 - _modulo_97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0"), new))
        return F.when(_modulo_97(F.concat(account, country, check)) == 1, _refilled(value, full, "0-9A-Z")).otherwise(value)

    return _once(F.regexp_replace(value, " ", ""), renumbered)


def _date(value: Column, key: str) -> Column:
    out = value
    for layout in DATE_FORMATS:
        day = F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY).cast("date"))
        span = DAYS[0] * DAYS[1]
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _permuted(day, *DAYS, key, "date").cast("int"))
        out = F.when(day.between(0, span - 1), F.date_format(moved, layout)).otherwise(out)
    return out


def _ipv4(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    number = sum(octets[i].cast("long") * 256 ** (3 - i) for i in range(4))
    return _once(_permuted(number, 65536, 65536, key, "ipv4"), lambda n: F.concat_ws(
        ".", *(F.shiftright(n, 8 * i).bitwiseAND(255).cast("string") for i in (3, 2, 1, 0))))


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    country = F.regexp_extract(value, COUNTRY, 0)
    number = F.substr(value, F.length(country) + 1)
    return F.concat(country, _refilled(number, _permuted_text(_digits(number), key, "phone")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    local = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(_permuted_text(local, key, "email"), F.substr(value, F.length(local) + 1)))
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(whole(IPV4), _ipv4(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SSN), _refilled(value, _permuted_text(_digits(value), key, "ssn")))
        .when(whole(CARD), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; ``pseudonyms`` counts the values found.

    Everything else in the texts stays. NULL stays NULL; texts without personal data stay
    the same. Numbers that fail their check (check digits of cards and IBANs, a day that does not
    exist) are left alone, though counted. A column named ``pseudonyms`` is replaced.
    """
    # most texts hold no digit and no @: they skip the search
    values = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    found = docs.withColumn("pseudonyms", values)
    pieces = F.arrays_zip(
        F.split(text, ANY, -1).alias("plain"), F.transform("pseudonyms", lambda value: pseudonym(value, key)).alias("new")
    )
    rebuilt = F.array_join(F.transform(pieces, lambda p: F.concat(p["plain"], F.coalesce(p["new"], F.lit("")))), "")
    columns = [F.when(F.size("pseudonyms") > 0, rebuilt).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`")
               for c in docs.columns if c != "pseudonyms"]
    return found.select(*columns, F.greatest(F.size("pseudonyms"), F.lit(0)).alias("pseudonyms"))
