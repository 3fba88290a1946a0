"""Format-preserving pseudonyms for personal data in text.

Card numbers, bank accounts, phone and social security numbers, network
addresses, dates, e-mail addresses and access tokens are replaced by another
value of the same format.  The replacement is a keyed Feistel permutation
within that format: each round adds a keyed hash of one half to the other
half.  Equal values therefore get equal pseudonyms in every document, two
values never share one, and no table of seen values is kept.

Numbers are checked first: a run of digits counts as a card only with a right
Luhn digit, as an account only with a right remainder by 97, and a date only
if it exists.  Check digits are computed anew, so pseudonyms stay valid.

Forms covered, besides e-mail, IPv4 and IPv6 addresses, tokens of 32 to 64 hexadecimal digits and
access keys of 20 characters from AKIA or ASIA on:
cards of 13 to 19 digits, unbroken or in groups; accounts (IBAN) unbroken or
in groups of four; social security numbers as 3-2-4 digits; dates as
yyyy-mm-dd and, with ``/``, ``.`` or ``-``, as day, month and year of four
digits (month first where only that is a date); phone numbers as 3-3-4 digits,
ten unbroken digits, with a leading zero as 2-2-2-2-2, 3-4-4, 4-3-4 or 5-3-3
digits or the like, or international with ``+`` (or 00 for countries in
``NATIONAL_DIGITS``).  Not covered: national numbers in other groups, years of
two digits, months as words and other kinds of passwords and keys.

Everything is a column expression.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import bind

ROUNDS = 8
GROUP = 256  # values whose ends are gathered at once

# How each kind of value looks.  All begin at the start of a word or number; the first kind whose check holds counts.
START = r"(?<![\p{L}\p{N}_.%-])"
CARD = "|".join(["[0-9]{13,19}", *[f"[0-9]{{4}}(?:{s}[0-9]{{4}}){{3}}|[0-9]{{4}}{s}[0-9]{{6}}{s}[0-9]{{4,5}}" for s in " -"]])
# Digits behind the country code where a country has one length: they tell where a number ends if others follow.
NATIONAL_DIGITS = {8: "45|47|65", 9: "31|33|34|41|48|61|351|420", 10: "1|7|30|44|52|90|91"}
GAP = r"(?: ?\(|\) ?|[ .-])?"
KNOWN = "|".join(rf"(?:{codes})(?: ?\(0\))?(?:{GAP}[0-9]){{{size}}}" for size, codes in NATIONAL_DIGITS.items())
COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
KINDS = {
    "email": r"[\p{L}\p{N}_.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",
    "token": r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "access key": r"A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "long address": r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])",
    "account": r"[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}(?![0-9A-Za-z])",
    "grouped account": r"[A-Z]{2}[0-9]{2}(?: [0-9A-Z]{4}(?![0-9A-Za-z])){2,7}(?: [0-9A-Z]{1,3}(?![0-9A-Za-z]))?",
    "address": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9/-])",
    "day": r"[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.|-[0-9]{1,2}-)[0-9]{4}(?![0-9]|[./-][0-9])",
    "social": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": f"(?:{CARD})(?![0-9])",
    "phone": r"\+?(?:[0-9]{1,3}[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "international": rf"(?:(?:\+|00)(?:{KNOWN})|\+[1-9](?:{GAP}[0-9]){{7,14}})(?![0-9])",
    "national": r"0(?:[1-9](?:[ .-][0-9]{2}){4}|[1-9][0-9][ -][0-9]{4}[ -][0-9]{4}|[1-9][0-9]{2,3}[ -][0-9]{3}[ -][0-9]{3,4})(?![0-9]|[ .-][0-9])",
    "ten digits": r"1?[2-9][0-9]{9}(?![0-9]|[.,][0-9])",
    "digits": rf"(?![0-9 -]{{1,18}}[ -](?:{CARD})(?![0-9]))[0-9](?:[ -]?[0-9]){{12,18}}(?![0-9])",  # a card in unusual groups
}
ANY = "|".join(KINDS.values())
WINDOW = 100  # characters that hold any value but an e-mail address, and what is looked at behind it
# Every such value holds one of these; the test is cheap and spares most texts the full search.
HINT = r"@|[0-9][^A-Za-z\n]{4}|[0-9a-f]{32}|[0-9A-F]{32}|A[KS]IA|[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]{0,4}:|[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11}| [0-9A-Z]{4})"

# Dates permute within the 400 years from 1700-01-01, a whole cycle of the calendar: 146097 = 189 x 773 days.
FIRST_DAY, DAYS_LEFT, DAYS_RIGHT = "1700-01-01", 189, 773


def _keyed(key: str, turn: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)


def permute_number(value: Column, left: Column, right: Column, key: str) -> Column:
    """A permutation of 0 .. left * right - 1."""
    def added(half: Column, other: Column, size: Column, i: Column) -> Column:
        step = F.conv(F.substring(_keyed(key, i, other), 1, 12), 16, 10).cast("long")
        return F.pmod(half + step, size)

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, added(state["l"], state["r"], left, i)).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise(added(state["r"], state["l"], right, i)).alias("r"))
    start = F.struct(F.floor(value / right).cast("long").alias("l"), F.pmod(value, right).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["l"] * right + s["r"])


# Letters beyond ASCII that change within their own row: the first, and how many follow on each other.
# Latin capitals and small letters, Latin Extended-A, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul.
LETTER_ROWS = [(0xC0, 23), (0xD8, 7), (0xDF, 24), (0xF8, 8), (0x100, 128), (0x391, 17), (0x3A3, 7), (0x3B1, 25), (0x410, 32), (0x430, 32),
               (0x5D0, 27), (0x621, 26), (0x641, 10), (0x3041, 86), (0x30A1, 90), (0x4E00, 20_992), (0xAC00, 11_172)]


def _other_letter(char: Column, step: Column) -> Column:
    """The letter ``step`` places further on in the row of ``char``, or ``char`` if it is in none."""
    def moved(row: Column) -> Column:
        first = F.element_at(row, 1)
        code = F.pmod(F.ascii(char) - first + step, F.element_at(row, 2)) + first
        return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")
    rows = F.from_json(F.lit(str([list(row) for row in LETTER_ROWS])), "array<array<int>>")
    own = F.filter(rows, lambda row: F.ascii(char).between(F.element_at(row, 1), F.element_at(row, 1) + F.element_at(row, 2) - 1))
    return F.coalesce(F.get(F.transform(own, moved), F.lit(0)), char)


def permute_text(value: Column, key: str, letters: int = 26) -> Column:
    """A permutation that keeps the length and, at each place, the kind of character.

    Digits become digits and ASCII letters become letters of the same case
    (only the first ``letters`` of the alphabet, if all of the value's are
    among them); letters of ``LETTER_ROWS`` change within their row, and every
    other character stays.
    """
    def shifted(half: Column, other: Column, i: Column) -> Column:
        def one(at: Column, stream: Column) -> Column:
            char = F.substr(half, at, F.lit(1))
            step = F.conv(F.substr(stream, F.pmod(at - 1, F.lit(31)) * 2 + 1, F.lit(3)), 16, 10).cast("int")
            code = F.ascii(char)
            moved = lambda first, size: F.char(F.pmod(code - first + step, F.lit(size)) + first)
            return (F.when(code.between(48, 57), moved(48, 10)).when(code.between(97, 96 + letters), moved(97, letters))
                    .when(code.between(65, 64 + letters), moved(65, letters)).when(code > 127, _other_letter(char, step)).otherwise(char))
        places = F.when(F.length(half) > 0, F.sequence(F.lit(1), F.length(half))).otherwise(F.array().cast("array<int>"))
        return bind(_keyed(key, i, other), lambda stream: F.array_join(F.transform(places, lambda at: one(at, stream)), ""))

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, shifted(state["l"], state["r"], i)).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise(shifted(state["r"], state["l"], i)).alias("r"))
    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("l"), F.substr(value, middle + 1, F.length(value)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def luhn_remainder(digits: Column) -> Column:
    """0 for a digit string whose last digit is the right Luhn check digit."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda at: F.substr(digits, -at, F.lit(1)).cast("int") * (2 - at % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10


def account_remainder(account: Column) -> Column:
    """1 for an account number (IBAN) with the right check digits."""
    def add(rest: Column, code: Column) -> Column:
        return F.when(code <= 57, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    moved = F.concat(F.substr(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    codes = F.transform(F.split(moved, ""), F.ascii)
    return F.aggregate(F.filter(codes, lambda code: code > 0), F.lit(0), add)


def _into_mask(mask: Column, digits: Column) -> Column:
    """The digits and letters of ``mask`` replaced by ``digits`` in turn; separators stay."""
    def one(at: Column) -> Column:
        char = F.substr(mask, at, F.lit(1))
        before = F.length(F.regexp_replace(F.substr(mask, F.lit(1), at), "[^0-9A-Za-z]", ""))
        return F.when(char.rlike("[0-9A-Za-z]"), F.substr(digits, before, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(mask)), one), "")


def _card(found: Column, key: str) -> Column:
    def renewed(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key))
        return bind(body, lambda b: F.concat(b, F.pmod(-luhn_remainder(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return bind(F.regexp_replace(found, "[^0-9]", ""), lambda digits: F.when(
        luhn_remainder(digits) == 0, bind(renewed(digits), lambda new: _into_mask(found, new))))


def _account(found: Column, key: str) -> Column:
    def renewed(body: Column) -> Column:
        country = F.substring(found, 1, 2)
        check = 98 - account_remainder(F.concat(country, F.lit("00"), body))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), body)
    return F.when(account_remainder(found) == 1, bind(permute_text(F.substr(found, F.lit(5), F.length(found)), key), renewed))


def _whole_account(found: Column) -> Column:
    """The most groups of ``found``, from the first, that are an account number; null if none are."""
    groups = F.split(found, " ")
    shorter = F.transform(F.sequence(F.lit(0), F.size(groups) - 1), lambda i: F.array_join(F.slice(groups, 1, F.size(groups) - i), " "))
    return F.get(F.filter(shorter, lambda s: bind(F.replace(s, F.lit(" "), F.lit("")), lambda a: (F.length(a) >= 15) & (account_remainder(a) == 1))), F.lit(0))


def _grouped_account(found: Column, key: str) -> Column:
    return bind(bind(F.replace(found, F.lit(" "), F.lit("")), lambda a: _account(a, key)), lambda new: _into_mask(found, new))


def _address(found: Column, key: str) -> Column:
    """Each part keeps its number of digits: it is one of 10, 90 or 156 values."""
    parts = F.split(found, "\\.")
    low = lambda p: F.when(F.length(p) == 1, 0).when(F.length(p) == 2, 10).otherwise(100)
    size = lambda p: F.when(F.length(p) == 1, 10).when(F.length(p) == 2, 90).otherwise(156).cast("long")
    a, b, c, d = [parts[i] for i in range(4)]
    left, right = size(a) * size(b), size(c) * size(d)
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * size(p) + p.cast("int") - low(p))

    def written(new: Column) -> Column:
        places = [(F.floor(new / right / size(b)), a), (F.floor(new / right) % size(b), b),
                  (F.floor(F.pmod(new, right) / size(d)), c), (new % size(d), d)]
        return F.concat_ws(".", *[(value + low(part)).cast("int").cast("string") for value, part in places])
    right_form = F.forall(parts, lambda p: p.cast("int").between(low(p), low(p) + size(p) - 1))
    return F.when(right_form, bind(permute_number(number, left, right, key), written))


def _other_day(date: Column, key: str) -> Column:
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("long")
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, F.lit(DAYS_LEFT), F.lit(DAYS_RIGHT), key).cast("int"))
    return F.when(day.between(0, DAYS_LEFT * DAYS_RIGHT - 1), new)


def _date(found: Column, key: str) -> Column:
    return F.date_format(_other_day(F.try_to_date(found, "yyyy-MM-dd"), key), "yyyy-MM-dd")


def _day(found: Column, key: str) -> Column:
    """Day, month and year, or month, day and year where only that is a date."""
    a, b, year = [F.split(found, "[./-]")[i] for i in range(3)]
    date = lambda day, month: F.try_to_date(F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0")), "yyyy-MM-dd")
    mark = F.substr(found, F.length(a) + 1, F.lit(1))
    like = lambda part, value: F.when(F.length(part) == 2, F.lpad(value.cast("string"), 2, "0")).otherwise(value.cast("string"))

    def written(new: Column, first: Column, second: Column) -> Column:
        return F.concat(like(a, first), mark, like(b, second), mark, F.date_format(new, "yyyy"))
    return F.coalesce(bind(_other_day(date(a, b), key), lambda new: written(new, F.dayofmonth(new), F.month(new))),
                      bind(_other_day(date(b, a), key), lambda new: written(new, F.month(new), F.dayofmonth(new))))


def _phone(found: Column, key: str) -> Column:
    def renewed(digits: Column) -> Column:
        country = F.length(digits) - 10
        return F.concat(F.substr(digits, F.lit(1), country), permute_text(F.substr(digits, country + 1, F.lit(10)), key))
    return bind(renewed(F.regexp_replace(found, "[^0-9]", "")), lambda new: _into_mask(found, new))


def _international(found: Column, key: str) -> Column:
    """The country code stays."""
    def renewed(digits: Column) -> Column:
        code = F.regexp_extract(digits, f"^(?:00)?(?:{COUNTRY})", 0)
        return F.concat(code, permute_text(F.substr(digits, F.length(code) + 1, F.length(digits)), key))
    # A bracketed zero is only dialled within the country and no part of the number.
    plain = F.replace(found, F.lit("(0)"), F.lit("(*)"))
    return bind(bind(F.regexp_replace(plain, "[^0-9]", ""), renewed), lambda new: F.replace(_into_mask(plain, new), F.lit("(*)"), F.lit("(0)")))


def _national(found: Column, key: str) -> Column:
    """The leading zero stays."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return bind(F.concat(F.lit("0"), permute_text(F.substr(digits, F.lit(2), F.length(digits)), key)), lambda new: _into_mask(found, new))


def _access_key(found: Column, key: str) -> Column:
    """The first four letters, which tell the kind of key, stay."""
    return F.concat(F.substring(found, 1, 4), permute_text(F.substr(found, F.lit(5), F.length(found)), key))


def _email(found: Column, key: str) -> Column:
    at = F.instr(found, "@")
    return F.concat(permute_text(F.substr(found, F.lit(1), at - 1), key), F.substr(found, at, F.length(found)))


RULES = {"email": _email, "token": lambda found, key: permute_text(found, key, letters=6), "account": _account,
         "address": _address, "date": _date, "social": permute_text, "card": _card, "phone": _phone, "digits": _card,
         "grouped account": _grouped_account, "day": _day, "international": _international, "ten digits": _phone,
         "national": _national, "access key": _access_key, "long address": lambda found, key: permute_text(found, key, letters=6)}
KEYS = {"digits": "card", "grouped account": "account", "day": "date", "international": "phone", "ten digits": "phone"}  # kinds that are another way to write a value of the kind named


def pseudonym(window: Column, key: str) -> Column:
    """The value that ``window`` begins with (``old``) and its pseudonym (``new``); null if no kind's check holds."""
    def swap(kind: str, pattern: str) -> Column:
        renewed = lambda old: bind(RULES[kind](old, f"{key}/{KEYS.get(kind, kind)}"), lambda new: F.when(
            new.isNotNull(), F.struct(old.alias("old"), new.alias("new"))))
        found = F.regexp_extract(window, f"^(?:{pattern})", 0)
        whole = _whole_account if kind == "grouped account" else lambda old: old
        return bind(found, lambda f: F.when(f != "", bind(whole(f), lambda old: F.when(old.isNotNull(), renewed(old)))))
    return F.coalesce(*[swap(kind, pattern) for kind, pattern in KINDS.items()])


def _left_over(found: Column) -> Column:
    """For each of ``found`` (size, old), how much of it belongs to a value begun before it: the value's end, or less.

    ``size`` is the length of the text from one place where a value may begin
    to the next, ``old`` that of the value there (0: none).  Only the rest of
    the last value is carried along; results gather in groups, so a text with
    many values takes time in proportion.
    """
    none = F.array().cast("array<int>")

    def add(state: Column, one: Column) -> Column:
        taken = (state["rest"] <= 0) & (one["old"] > 0)
        rest = F.when(taken, one["old"]).otherwise(F.greatest(state["rest"], F.lit(0))) - one["size"]
        return F.struct(rest.alias("rest"), F.concat(state["done"], F.array(state["rest"])).alias("done"))

    def add_group(state: Column, first: Column) -> Column:
        group = F.aggregate(F.slice(found, first, GROUP), F.struct(state["rest"].alias("rest"), none.alias("done")), add)
        return bind(group, lambda g: F.struct(g["rest"].alias("rest"), F.concat(state["groups"], F.array(g["done"])).alias("groups")))

    firsts = F.when(F.size(found) > 0, F.sequence(F.lit(1), F.size(found), F.lit(GROUP))).otherwise(none)
    start = F.struct(F.lit(0).alias("rest"), F.array().cast("array<array<int>>").alias("groups"))
    return F.aggregate(firsts, start, add_group, lambda state: F.flatten(state["groups"]))


def _replaced(text: Column, key: str) -> Column:
    """``text`` with its values replaced, and ``n``: how many.

    The text is parted wherever a value may begin.  A value whose check fails
    takes nothing with it, so one that begins within it is still found.
    """
    padded = F.concat(F.lit("\n"), text)  # so the first piece never begins with a value
    windows = F.regexp_extract_all(padded, F.lit(f"{START}(?={ANY})(?=({KINDS['email']}|[\\s\\S]{{1,{WINDOW}}}))"), F.lit(1))

    def parted(pieces: Column) -> Column:
        swaps = F.transform(windows, lambda w: pseudonym(w, key))
        return F.zip_with(F.slice(pieces, 2, F.size(pieces)), swaps, lambda piece, swap: F.struct(
            piece.alias("piece"), F.length(piece).alias("size"), F.coalesce(F.length(swap["old"]), F.lit(0)).alias("old"), swap["new"].alias("new")))

    def written(first: Column, found: Column, rest: Column) -> Column:
        taken = F.zip_with(found, rest, lambda f, r: F.struct(((r <= 0) & (f["old"] > 0)).alias("taken"), f.alias("f"), r.alias("r")))
        one = lambda t: F.when(t["taken"], F.concat(t["f"]["new"], F.substr(t["f"]["piece"], t["f"]["old"] + 1, t["f"]["size"]))).otherwise(
            F.substr(t["f"]["piece"], F.greatest(t["r"], F.lit(0)) + 1, t["f"]["size"]))
        return bind(taken, lambda all_: F.struct(F.concat(F.substr(first, F.lit(2), F.length(first)), F.array_join(F.transform(all_, one), "")).alias("text"),
                                                 F.size(F.filter(all_, lambda t: t["taken"])).alias("n")))

    return bind(F.split(padded, f"{START}(?={ANY})", -1), lambda pieces: bind(parted(pieces), lambda found: bind(
        _left_over(found), lambda rest: written(F.get(pieces, F.lit(0)), found, rest))))


def session_key(spark: SparkSession) -> str:
    """The secret that the session has as ``spark.cohortlens.pseudonymKey``, or a new random one for this run.

    Whoever has the key can undo pseudonyms.  Values stay linked between runs only under the same key.
    """
    return spark.conf.get("spark.cohortlens.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced, and ``n_replaced`` (long): how many values.

    Only ``text`` changes (and a column ``n_replaced`` that was there before).
    A null text stays null and an empty one empty; texts without such values
    pass through as they are, and values that fail their check stay.  Equal
    rows get equal results.
    """
    found = F.when(F.col(text).rlike(HINT), _replaced(F.col(text), key))
    done = docs.select(F.struct(*docs.columns).alias("row"), found.alias("done"))
    has = F.col("done.n") > 0
    changed = {text: F.when(has, F.col("done.text")).otherwise(F.col(f"row.`{text}`")),
               "n_replaced": F.when(has, F.col("done.n")).otherwise(0).cast("long")}
    names = docs.columns + ["n_replaced"] * ("n_replaced" not in docs.columns)
    return done.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in names])
