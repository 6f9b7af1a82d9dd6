"""Format-preserving pseudonyms for personal data in texts.

Card numbers (Luhn-valid), IBANs, phone numbers, IPv4 addresses and calendar dates are
replaced by others of the same form: a keyed Feistel network permutes each
kind of value within its own range. Equal values get equal pseudonyms in every
document, and different values different ones, so records stay linked without
showing whom they are about. The local part of an e-mail address becomes a
keyed digest. What fails validation (a number with a wrong check digit, an
octet over 255, the 31st of June) is ordinary text and stays.

- Cards keep their length and spacing; the last digit is the right check digit.
  Other numbers may stand beside them: every stretch of whole groups of digits is tested.
- IBANs keep country, bank and spacing and get the right check digits; the last ten digits of the account change.
- North American phone numbers keep their signs, country code, and the first digits of area and exchange.
  Others (international, or as written in Germany, France, Spain and Britain) keep all but the last seven digits.
- Dates may start with the year, the day or the month, and have years of four digits. What can be read as
  day first is; only where that is no date does the month come first, also in the pseudonym.
- Dates move within blocks of 28 years from 1901 to 2096, which all have 10,227 days.

Only Spark's built-in functions are used. A null text stays null. Repeated
rows get equal results; an empty table gives an empty result; extra columns
pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./-])(?:\d{4}/\d{2}/\d{2}|\d{1,2}(?<mark>[./-])\d{1,2}\k<mark>\d{4})(?![/-]?\d)"
_PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?|\d[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: NEXT stands where another number may begin, which is then not part of the phone number.
_OTHER_PHONE = "(?<![\\d+.,])(?:" + "|".join((
    r"(?:\+|00)[1-9]\d{0,2}(?:[ ./()-]{0,3}NEXT\d){6,12}", r"0[1-9](?:[ .-]?NEXT\d\d){4}",
    r"\(?0[1-9]\d{1,3}\)?[ /-]{1,3}NEXT(?:\d{5,8}|\d{3,4}[ -]NEXT\d{3,4}|\d{2,3}(?:[ -]NEXT\d\d){2,3})",
    r"[679]\d\d(?:[ -]NEXT\d{3}){2}", r"[679]\d\d(?:[ -]NEXT\d\d){3}")) + r")(?!\d)"
_NOT_NEXT = r"\d{1,4}[./-]\d{1,2}[./-]\d{1,4}(?!\d)|\d{1,3}(?:\.\d{1,3}){3}(?!\d)"
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM",
    28: "AL AZ CY DO GT HU LB PL SV", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC"}
_IBAN = r"\b(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{'|'.join(lands.split())})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, lands in _IBAN_LENGTHS.items()) + r")\b"
#: From each group of digits on, the longest stretch of whole groups that a card number may fill.
_STRETCH = r"(?<!\d)(?=(\d(?:[ -]?\d){12,18}(?!\d)))"
#: Texts without a match have nothing to replace.
_ANY = "|".join((_EMAIL, _IBAN, _PHONE, _ADDRESS, _DATE, _OTHER_PHONE.replace("NEXT", ""), _STRETCH))
#: How card numbers are usually grouped, after the first digits that issuers have.
_USUAL_CARD = r"^(?:2[2-7]|[3-6]\d)\d\d(?:([ -]?)\d{4}\1\d{4}\1\d{4}|([ -]?)\d{6}\2\d{4,5})$"
ROUNDS = 8
_BLOCK_DAYS, _FIRST_DAY, _BLOCKS = 10_227, "1901-01-01", 7


def permuted(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (high, low) below the two sizes, as a
    struct: each round adds a digest of one half to the other."""
    def step_of(i: int):
        def step(x: Column) -> Column:
            kept, moved, size = (x["low"], x["high"], high_size) if i % 2 == 0 else (x["high"], x["low"], low_size)
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lit(str(i)), high_size.cast("string"), kept.cast("string")), 256)
            new = F.pmod(moved + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size.cast("long"))
            return F.struct(new.alias("high"), kept.alias("low")) if i % 2 == 0 else F.struct(kept.alias("high"), new.alias("low"))
        return step

    half = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    for i in range(ROUNDS):
        half = _let(half, step_of(i))
    return half


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 36 digits as another of the same length."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    size = [F.rpad(F.lit("1"), (k + 1).cast("int"), "0").cast("long") for k in (left, n - left)]
    half = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, n), size[0], size[1], key, kind)
    return _let(half, lambda x: F.concat(F.lpad(x["high"].cast("string"), left, "0"), F.lpad(x["low"].cast("string"), (n - left).cast("int"), "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """The sum whose last digit is 0 for a valid card number."""
    n = F.length(digits)
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add)


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced one by one."""
    def sign(i: Column) -> Column:
        own = F.substring(form, i, F.lit(1))
        return F.when(own.rlike(r"\d"), F.substring(digits, F.length(_digits(F.substring(form, F.lit(1), i))), F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), sign), "")


def _card(value: Column, key: str) -> Column:
    def new(d: Column) -> Column:
        body = _permute_digits(F.substring(d, F.lit(1), F.length(d) - 1), key, "card")
        return _let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return _let(_digits(value), lambda d: F.when(luhn_sum(d) % 10 == 0, _let(new(d), lambda x: _refill(value, x))).otherwise(value))


def _phone(value: Column, key: str) -> Column:
    def new(d: Column) -> Column:
        n = F.length(d)
        part = lambda back, size: F.substring(d, n - back, F.lit(size))
        moved = _permute_digits(F.concat(part(8, 2), part(5, 6)), key, "phone")
        return _let(moved, lambda m: F.concat(F.substring(d, F.lit(1), n - 9), F.substring(m, 1, 2), part(6, 1), F.substring(m, 3, 6)))
    return _let(_digits(value), lambda d: _let(new(d), lambda x: _refill(value, x)))


def _address(value: Column, key: str) -> Column:
    def new(o: Column) -> Column:
        half = permuted(o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(65536), F.lit(65536), key, "address")
        return _let(half, lambda x: F.concat_ws(".", *(
            (F.floor(x[h] / 256) if top else x[h] % 256).cast("string") for h in ("high", "low") for top in (True, False))))
    octets = F.split(value, r"\.").cast("array<int>")
    return _let(octets, lambda o: F.when(F.array_max(o) <= 255, new(o)).otherwise(value))


def _other_phone(value: Column, key: str) -> Column:
    def new(d: Column) -> Column:
        return F.concat(F.substring(d, F.lit(1), F.length(d) - 7), _permute_digits(F.substring(d, F.length(d) - 6, F.lit(7)), key, "other phone"))
    return _let(_digits(value), lambda d: _let(new(d), lambda x: _refill(value, x)))


def iban_remainder(signs: Column) -> Column:
    """The remainder by 97 of an IBAN without spaces; 1 if it is valid."""
    def add(total: Column, c: Column) -> Column:
        return F.when(c.rlike(r"\d"), total * 10 + c.try_cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(F.concat(F.substring(signs, F.lit(5), F.length(signs)), F.substring(signs, 1, 4)), ""), F.lit(0), add)


def _iban(value: Column, key: str) -> Column:
    def new(d: Column) -> Column:
        # All digits of the value but the two check digits, which come first.
        n = F.length(d)
        moved = F.concat(F.lit("00"), F.substring(d, F.lit(3), n - 12), _permute_digits(F.substring(d, n - 9, F.lit(10)), key, "iban"))
        return _let(_let(moved, lambda m: _refill(value, m)), lambda v: F.concat(F.substring(v, 1, 2), F.lpad(
            (98 - iban_remainder(F.replace(v, F.lit(" "), F.lit("")))).cast("string"), 2, "0"), F.substring(v, F.lit(5), F.length(v))))
    valid = (iban_remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1) & (F.length(_digits(value)) >= 12)
    return F.when(valid, _let(_digits(value), new)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    def moved(day: Column) -> Column:
        block, place = F.floor(day / _BLOCK_DAYS), day % _BLOCK_DAYS
        # 10,227 days are 21 times 487.
        half = permuted(F.floor(place / 487), place % 487, F.lit(21), F.lit(487), key, "date")
        return _let(half, lambda x: (block * _BLOCK_DAYS + x["high"] * 487 + x["low"]).cast("int"))

    date = lambda day: F.date_add(F.lit(_FIRST_DAY).cast("date"), day)
    def month_first(day: Column) -> Column:
        # Go on until the new date, too, can only be read with the month first.
        return F.aggregate(F.sequence(F.lit(1), F.lit(60)), moved(day), lambda x, _: F.when(F.dayofmonth(date(x)) > 12, x).otherwise(moved(x)))

    def replaced(parts: Column) -> Column:
        mark, short = F.regexp_extract(value, r"\D", 0), F.length(value) < 10
        place = lambda y, m, d: F.datediff(F.concat_ws("-", parts[y], F.lpad(parts[m], 2, "0"), F.lpad(parts[d], 2, "0")).try_cast("date"), F.lit(_FIRST_DAY).cast("date"))
        def written(day: Column, form: tuple[str, ...]) -> Column:
            padded = F.concat_ws("|", *(F.date_format(date(day), f) for f in form))
            return F.replace(F.when(short, F.regexp_replace(padded, r"\b0", "")).otherwise(padded), F.lit("|"), mark)
        inside = lambda day: (day >= 0) & (day < _BLOCKS * _BLOCK_DAYS)
        days = F.struct(place(0, 1, 2).alias("year"), place(2, 1, 0).alias("day"), place(2, 0, 1).alias("month"))
        return _let(days, lambda d: F.when(F.length(parts[0]) == 4, F.when(inside(d["year"]), written(moved(d["year"]), ("yyyy", "MM", "dd"))))
                    .when(inside(d["day"]), written(moved(d["day"]), ("dd", "MM", "yyyy")))
                    .when(inside(d["month"]), written(month_first(d["month"]), ("MM", "dd", "yyyy"))))
    return F.coalesce(_let(F.split(value, r"\D"), replaced), value)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))


def _valid_cards(text: Column) -> Column:
    """The different stretches of whole digit groups that are valid card numbers."""
    starts = lambda stretch: F.array(*(F.regexp_extract(stretch, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in range(13, 20)))
    stretches = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_STRETCH), F.lit(1)), starts)))
    return F.filter(stretches, lambda c: F.when(c != "", luhn_sum(_digits(c)) % 10 == 0).otherwise(False))


def _personal(cards: Column) -> Column:
    """The pattern of all personal data in a text with these valid card numbers.

    One stretch in ten is valid by chance. So the usual forms of cards go
    first, and any other stretch gives way to one that starts inside it."""
    def pattern(usual: Column) -> Column:
        some, listed = F.size(usual) > 0, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(usual, "|"), F.lit(r")(?!\d)"))
        inside = lambda c: F.when(some, F.concat(F.lit(r"(?![\d -]{1,"), (F.length(c) - 1).cast("string"), F.lit("}"), listed, F.lit(")"))).otherwise("")
        others = F.transform(F.array_except(cards, usual), lambda c: F.concat(inside(c), c))
        phone = F.replace(F.lit(_OTHER_PHONE), F.lit("NEXT"), F.concat(F.lit(f"(?!{_NOT_NEXT}"), F.when(some, F.concat(F.lit("|"), listed)).otherwise(""), F.lit(")")))
        return F.concat_ws("|", F.lit(_EMAIL), F.lit(_IBAN), F.when(some, listed), F.lit("|".join((_PHONE, _ADDRESS, _DATE))), phone, F.when(
            F.size(others) > 0, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(others, "|"), F.lit(r")(?!\d|(?:\.\d{1,3}){3})"))))
    return _let(F.filter(cards, lambda c: c.rlike(_USUAL_CARD)), pattern)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), _email(value, key)).when(value.rlike("^[A-Z]"), _iban(value, key)).when(whole(_DATE), _date(value, key))
            .when(whole(_ADDRESS), _address(value, key)).when(whole(_PHONE), _phone(value, key))
            .when(whole(_OTHER_PHONE.replace("NEXT", "")), _other_phone(value, key)).otherwise(_card(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """A struct for each text: the text with its personal data replaced, and
    how many values were. ``key`` is the secret that decides the permutations."""
    def join(row: Column) -> Column:
        new = F.array_append(row["new"], F.lit(""))
        return F.struct(F.array_join(F.flatten(F.zip_with(row["pieces"], new, lambda a, b: F.array(a, b))), "").alias("text"),
                        F.size(F.filter(F.arrays_zip(row["found"].alias("a"), row["new"].alias("b")), lambda p: p["a"] != p["b"])).alias("replaced"))

    def replaced(pattern: Column) -> Column:
        rows = _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda f: F.struct(
            F.split(text, pattern, -1).alias("pieces"), f.alias("found"), F.transform(f, lambda v: pseudonym(v, key)).alias("new")))
        return _let(rows, join)

    return F.when(text.rlike(_ANY), _let(_let(_valid_cards(text), _personal), replaced)).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("replaced")))
