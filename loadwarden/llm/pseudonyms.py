"""Format-preserving pseudonyms for personal data, as column expressions only.

Values are found by pattern and checked: card numbers by their check digit,
network addresses by the range of their parts, dates against the calendar.
What fails its check stays as it is.  Numbers side by side are read as the dates,
phone and card numbers they are made of.  One in ten rows of digits has a right check
digit by chance, so a card number in groups must also be grouped as cards are and start
as issuers' numbers do; other rows of numbers stay as they are.
A keyed Feistel network then permutes the
value among all values of the same format, so two values never share a
pseudonym, equal values get equal ones in every document, and card numbers,
addresses and dates stay valid:

* card numbers of 13 to 19 digits keep their separators and get a new check digit;
* phone numbers keep their layout and country code;
* US social security numbers move within the ranges that are given out;
* IBANs keep their country and letters and get new check digits;
* IPv4 addresses move within all addresses, and so do IPv6 addresses, written in full;
* dates (year first, day first with dots, or with slashes) move within the years
  1800 to 2199; with slashes the month comes first in the new date, and in the old
  one wherever it can;
* long hexadecimal secrets stay as long as they were.

E-mail addresses have no fixed format to permute within; they become a keyed
hash at ``example.com``.  Null texts stay null, empty ones empty.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.tables import free_name, read_table

ROUNDS = 8
KEY_SETTING = "spark.loadwarden.pseudonym.secret"

EMAIL = r"(?<![\p{L}\p{M}\p{N}_.%+-])[\p{L}\p{M}\p{N}_.%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)++"
SECRET = r"(?<![\w])[0-9a-fA-F]{32,128}(?![\w])"
DATE = r"(?<![\w.])(?:[12]\d{3}([-/])[01]\d\1[0-3]\d|[0-3]\d\.[01]\d\.[12]\d{3})(?![\w])"
SLASHED = r"(?<![\w/.])[0-3]?\d/[0-3]?\d/[12]\d{3}(?![\w/])"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}  # by length
IBAN = r"(?<![\w])(?=[A-Z]{2}\d\d)(?:" + "|".join(rf"(?:{names})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_COUNTRIES.items()) + r")(?![\w])"
HEX_GROUPS = r"[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4})"
LONG_ADDRESS = rf"(?<![\w:.])(?=[a-fA-F:]*\d)(?=[0-9a-fA-F]{{0,4}}:)(?:{HEX_GROUPS}{{7}}|(?:{HEX_GROUPS}{{0,6}})?::(?:{HEX_GROUPS}{{0,6}})?)(?![\w:]|\.\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
# All numbers side by side, up to one that starts an address, a phone number or a date with other marks.
CARD = r"(?<![\w])(?=\d(?:[ -]?\d){12})\d++(?![\w])(?:[ -](?!\d{1,4}[./]\d)\d++(?![\w]))*+"
PHONE = r"(?<![\w])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w])"
# What numbers side by side are made of: dates, phone numbers, and the groups between them.
DASHED = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!\d)|[12]\d{3}-[01]\d-[0-3]\d(?!\d)|\d{3}[ -]\d{3}[ -]\d{4}(?!\d)"
PART = rf"(?<!\d)(?:{DASHED}|\d++(?:[ -](?!{DASHED})\d++)*+)"
ISSUER = r"4|5[0-8]|6|3[0-689]|2(?:2[2-9]|[3-6]|7[0-2])"
USUAL_CARD = rf"^(?:\d{{13,19}}|(?={ISSUER})(?:\d{{4}}([ -])\d{{4}}\1\d{{4}}\1\d{{1,4}}(?:\1\d{{3}})?|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{8}}[ -]\d{{8}}))[ -]?$"
CARD_GROUPS = 5  # at most
# A phone number ends where a date, another phone number or a card number starts.
NEXT = rf"{DASHED}|\d\d?/\d|\d{{3}}\.\d{{3}}\.\d{{4}}|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}[ -]\d|\d{{13}}"
ABROAD = rf"(?<![\w])(?:\+1[ .-]?(?=\d)|\+[2-9])(?:(?:[ .-](?!{NEXT}))?\(?\d\)?){{7,14}}(?![\w])"
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ANY = "|".join((SECRET, DATE, SLASHED, SOCIAL, IBAN, LONG_ADDRESS, ADDRESS, CARD, PHONE, ABROAD, EMAIL))

CALENDAR_START = "1800-01-01"
CALENDAR_PARTS = (189, 773)  # their product is the number of days in 400 years


def _keyed(key: str, *parts: Column) -> Column:
    """60 pseudo-random bits that depend on the key and all parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, use: str) -> Column:
    """Permute the pairs (``left`` < ``left_size``, ``right`` < ``right_size``); a struct ``a``, ``b``."""

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        moved_a = F.pmod(a + _keyed(key, F.lit(use), left_size, right_size, i, b), left_size)
        moved_b = F.pmod(b + _keyed(key, F.lit(use), left_size, right_size, i, a), right_size)
        return F.struct(F.when(i % 2 == 0, moved_a).otherwise(a).alias("a"), F.when(i % 2 == 1, moved_b).otherwise(b).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), turn)


def _permuted(digits: Column, key: str, use: str, base: int = 10) -> Column:
    """Permute all numbers of one length; at most 36 decimal or 24 hexadecimal digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    number = lambda s: F.conv(s, base, 10).cast("long")
    written = lambda x, width: F.lpad(F.lower(F.conv(x.cast("string"), 10, base)), width, "0")
    power = lambda width: F.pow(F.lit(float(base)), width).cast("long")
    moved = F.transform(
        F.array(feistel(number(F.substr(digits, F.lit(1), half)), number(F.substr(digits, half + 1)), power(half), power(n - half), key, use)),
        lambda p: F.concat(written(p["a"], half), written(p["b"], n - half)),
    )
    return moved[0]


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of 10 for a valid number."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        doubled = F.substr(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)


def _in_layout(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, from the left, by ``digits``."""
    place = lambda i: F.length(_only_digits(F.substr(value, F.lit(1), i)))
    char = lambda i: F.substr(value, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(char(i).between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(char(i))), "")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _card(value: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        payload = _permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        renewed = _with(payload, lambda p: F.concat(p, F.pmod(-_luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits) % 10 == 0, _with(renewed, lambda d: _in_layout(value, d))).otherwise(value)

    return _with(_only_digits(value), replaced)


def _is_card(value: Column) -> Column:
    return F.when(value.rlike(USUAL_CARD), _with(_only_digits(value), lambda digits: _luhn_sum(digits) % 10 == 0)).otherwise(False)


def _card_pieces(value: Column) -> Column:
    """Groups of digits as card numbers, the first and longest first, and what stands between them."""

    def cut(groups: Column) -> Column:
        n = F.size(groups)
        joined = lambda i, end: F.array_join(F.slice(groups, i + 1, end - i), "")
        ends = lambda i: F.filter(F.sequence(F.least(n, i + CARD_GROUPS), i + 1, F.lit(-1)), lambda end: _is_card(joined(i, end)))
        card = lambda i, end: F.struct(i.cast("int").alias("start"), end.cast("int").alias("end"))
        possible = F.filter(F.transform(F.sequence(F.lit(0), n - 1), lambda i: card(i, F.get(ends(i), F.lit(0)))), lambda c: c["end"].isNotNull())

        def take(taken: Column, c: Column) -> Column:
            last = F.coalesce(F.get(taken, F.size(taken) - 1)["end"], F.lit(0))
            return F.when(c["start"] < last, taken).otherwise(F.array_append(taken, c))

        def pieces(taken: Column) -> Column:
            before = lambda k: F.coalesce(F.get(taken, k - 1)["end"], F.lit(0))
            both = lambda c, k: F.array(joined(before(k), c["start"]), joined(c["start"], c["end"]))
            return F.flatten(F.transform(F.concat(taken, F.array(card(n, n))), both))

        return _with(F.aggregate(possible, F.array().cast("array<struct<start: int, end: int>>"), take), pieces)

    return _with(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), cut)


def _pieces(value: Column) -> Column:
    """A found value as the values it is made of, in order, with what stands between them."""
    parts = F.regexp_extract_all(value, F.lit(PART), F.lit(0))
    between = F.split(value, PART, -1)
    whole = lambda part: part.rlike(f"^(?:{DASHED})$")
    cut = F.flatten(F.transform(parts, lambda part, i: F.concat(F.array(F.get(between, i)), F.when(whole(part), F.array(part)).otherwise(_card_pieces(part)))))
    is_run = value.rlike(f"^(?:{CARD})$") & ~value.rlike(f"^(?:{SECRET})$")
    return F.when(is_run & ~_is_card(value), cut).otherwise(F.array(value))


def _phone(value: Column, key: str) -> Column:
    local = F.right(_only_digits(value), F.lit(10))
    country = F.when(value.startswith("+"), "1").otherwise("")
    return _with(F.concat(country, _permuted(local, key, "phone")), lambda d: _in_layout(value, d))


def _abroad(value: Column, key: str) -> Column:
    def replaced(digits: Column) -> Column:
        country = F.regexp_extract(digits, COUNTRY_CODE, 0)
        return F.concat(country, _permuted(F.substr(digits, F.length(country) + 1), key, "phone"))

    return _with(_with(_only_digits(value), replaced), lambda d: _in_layout(value, d))


def _social(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serial numbers from 0001 are given out."""
    part = lambda at, n: F.substring(value, at, n).cast("long")
    size = lambda n: F.lit(n).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    moved = feistel(area, (part(5, 2) - 1) * 9999 + part(8, 4) - 1, size(898), size(99 * 9999), key, "social")
    padded = lambda x, n: F.lpad(x.cast("string"), n, "0")
    return _with(moved, lambda p: F.concat_ws("-", padded(p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), 3), padded(F.floor(p["b"] / 9999) + 1, 2), padded(p["b"] % 9999 + 1, 4)))


def _iban_check(plain: Column) -> Column:
    """The two check digits that an IBAN without spaces must have."""

    def add(rest: Column, char: Column) -> Column:
        number = F.when(char.between("0", "9"), char.cast("int")).otherwise(F.ascii(char) - 55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 2), F.lit("00")), "")
    return F.lpad((98 - F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0), add)).cast("string"), 2, "0")


def _iban(value: Column, key: str) -> Column:
    def replaced(plain: Column) -> Column:
        account = _only_digits(F.substr(plain, F.lit(5)))
        moved = _with(_permuted(account, key, "iban"), lambda d: _in_layout(plain, F.concat(F.lit("00"), d)))
        renewed = _with(moved, lambda p: _in_layout(value, F.concat(_iban_check(p), _only_digits(F.substr(p, F.lit(5))))))
        # Every country's account numbers have several digits.
        valid = (F.substring(plain, 3, 2) == _iban_check(plain)) & (F.length(account) > 1)
        return F.when(valid, renewed).otherwise(value)

    return _with(F.translate(value, " ", ""), replaced)


def _long_address(value: Column, key: str) -> Column:
    groups = lambda text: F.filter(F.split(text, ":"), lambda g: g != "")
    halves = F.split(value, "::")
    left, right = groups(halves[0]), groups(F.coalesce(F.get(halves, F.lit(1)), F.lit("")))
    missing = F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right))
    full = F.array_join(F.transform(F.concat(left, missing, right), lambda g: F.lpad(F.lower(g), 4, "0")), "")
    written = lambda h: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.substr(h, i * 4 + 1, F.lit(4))), ":")
    return F.when(F.size(left) + F.size(right) <= 8, _with(_with(full, lambda h: _secret(h, key)), written)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    def replaced(parts: Column) -> Column:
        half = F.lit(65536).cast("long")
        moved = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], half, half, key, "address")
        byte = lambda x, high: (F.floor(x / 256) if high else x % 256).cast("string")
        written = _with(moved, lambda p: F.concat_ws(".", byte(p["a"], True), byte(p["a"], False), byte(p["b"], True), byte(p["b"], False)))
        return F.when(F.array_max(parts) < 256, written).otherwise(value)

    return _with(F.split(value, r"\.").cast("array<long>"), replaced)


def _date(value: Column, key: str) -> Column:
    slashed = value.rlike(r"^\d\d?/")
    year_first = F.substr(value, F.lit(5), F.lit(1)).isin("-", "/") & ~slashed
    mark = F.when(year_first, F.substr(value, F.lit(5), F.lit(1))).when(slashed, "m").otherwise(".")
    parts = F.transform(F.split(value, "/"), lambda p: F.lpad(p, F.greatest(F.length(p), F.lit(2)), F.lit("0")))
    month_first = F.get(parts, F.lit(0)) <= "12"
    month, day_of_month = F.when(month_first, F.get(parts, F.lit(0))).otherwise(F.get(parts, F.lit(1))), F.when(month_first, F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(0)))
    iso = F.when(slashed, F.concat_ws("-", F.get(parts, F.lit(2)), month, day_of_month)).when(year_first, F.translate(value, "/", "-")).otherwise(F.regexp_replace(value, r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1"))
    start, (left, right) = F.to_date(F.lit(CALENDAR_START)), CALENDAR_PARTS

    def replaced(day: Column) -> Column:
        size = lambda n: F.lit(n).cast("long")
        moved = _with(feistel(F.floor(day / right), day % right, size(left), size(right), key, "date"), lambda p: F.date_add(start, (p["a"] * right + p["b"]).cast("int")))
        pattern = lambda d: F.when(mark == ".", F.date_format(d, "dd.MM.yyyy")).when(mark == "m", F.date_format(d, "MM/dd/yyyy")).when(mark == "/", F.date_format(d, "yyyy/MM/dd")).otherwise(F.date_format(d, "yyyy-MM-dd"))
        return F.when(day.between(0, left * right - 1), _with(moved, pattern)).otherwise(value)

    return _with(F.date_diff(F.try_to_date(iso, "yyyy-MM-dd"), start), replaced)


def _secret(value: Column, key: str) -> Column:
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 16).cast("int")), lambda i: F.substr(value, i * 16 + 1, F.lit(16)))
    return F.array_join(F.transform(pieces, lambda p, i: F.when(F.length(p) > 1, _permuted(p, key, "secret", 16)).otherwise("0")), "")


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 32), F.lit("@example.com"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by the patterns; the value itself where its check fails."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(SECRET), _secret(value, key))
        .when(whole(DATE) | whole(SLASHED), _date(value, key))
        .when(whole(SOCIAL), _social(value, key))
        .when(whole(IBAN), _iban(value, key))
        .when(whole(LONG_ADDRESS), _long_address(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(ABROAD), _abroad(value, key))
        .when(_is_card(value), _card(value, key))
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the values replaced.

    Use one secret ``key`` for all tables whose values must stay linked.
    """
    columns = [c for c in docs.columns if c.lower() != "n_replaced"]
    old_values, new_values = free_name(docs, "old_values"), free_name(docs, "new_values")
    found = docs.select(*[F.col(f"`{c}`") for c in columns], F.transform(F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)), _pieces).alias(old_values))
    renamed = found.withColumn(new_values, F.transform(old_values, lambda pieces: F.transform(pieces, lambda v: pseudonym(v, key))))
    between = F.split(F.col(text), ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, new_values, lambda kept, new: F.concat(kept, F.coalesce(F.array_join(new, ""), F.lit("")))), "")
    replaced = F.size(F.filter(F.zip_with(F.flatten(old_values), F.flatten(new_values), lambda old, new: old != new), lambda changed: changed))
    return renamed.select(
        *[F.when(F.size(old_values) > 0, rebuilt).otherwise(F.col(text)).alias(c) if c == text else F.col(f"`{c}`") for c in columns],
        F.when(F.size(old_values) > 0, replaced).otherwise(0).alias("n_replaced"),
    )


def release_key(spark: SparkSession) -> str:
    """The secret key in the session's ``KEY_SETTING``.

    Whoever knows it can undo the pseudonyms.  A session without one gets a
    random key of its own, which links equal values within that session alone.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data under pseudonyms of the session's key."""
    return pseudonymize(read_table(spark, tables_dir, "documents"), release_key(spark))
