"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each value found is checked (card numbers by their check digit, IP addresses,
telephone numbers and dates by their ranges), written as a row of small numbers,
and permuted among all values of its format by a keyed Feistel network. Equal
values get equal pseudonyms in every document, whatever their punctuation, so
records stay linked; without the key they can't be traced back.

Covered are e-mail addresses, dates written year first, IPv4 addresses,
telephone numbers of ten digits in groups, with or without a country code, and
payment card numbers of known issuers, whole or in their usual groups. Other
personal values stay: national identity and account numbers, IPv6 addresses,
dates written day first or with a time, and telephone numbers grouped otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+"
DATE = r"(?<![\w/.-])\d{4}(?:-\d{2}-|/\d{2}/|\.\d{2}\.)\d{2}(?![\w/-])"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)"
PHONE = r"(?<![\w])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
#: A run of numbers with at least 13 digits, up to where a value of another kind begins. It can hold several cards.
CARDS = rf"(?<!\w)(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{DATE}|{ADDRESS}|{PHONE}|{EMAIL})\d++(?!\w))*+"
#: A card number in a longer run: unbroken, in fours with up to three digits more, or in groups of four, six and the rest.
CARD = r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5})[ -]?$"
#: How many groups a card number in groups can have.
CARD_PARTS = (5, 4, 3)
#: The first two digits of payment cards.
ISSUERS = (*range(22, 28), 30, *range(34, 59), *range(60, 70))
#: A run of more numbers than this is a list; groups in it are cards only if most of it is.
LIST = 24
#: All kinds; the first that fits at a place wins.
ANY = "|".join((DATE, ADDRESS, PHONE, CARDS, EMAIL))
ROUNDS = 8
_STRETCH = 256
#: First day, and two factors of the number of days, of each century whose dates are permuted within it.
CENTURIES = (("1900-01-01", 92, 397), ("2000-01-01", 75, 487))


def permute(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """Permutes an array of numbers, each from 0 to below its ``sizes``, one to one under ``key``.

    In turn each half is shifted by amounts that depend on the other half.
    """

    def shifted(values: Column, turn: Column) -> Column:
        def moves(i: Column) -> Column:
            return (i < F.floor(F.size(values) / 2)) == (turn % 2 == 0)

        def amount(digest: Column, i: Column) -> Column:
            return F.conv(F.substr(digest, (i % 16 * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")

        def move(digest: Column) -> Column:
            return F.transform(values, lambda v, i: F.when(moves(i), (v + amount(digest, i)) % F.get(sizes, i)).otherwise(v))

        fixed = F.array_join(F.transform(F.filter(values, lambda _, i: ~moves(i)), lambda v: v.cast("string")), ",")
        return F.transform(F.array(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), fixed), 256)), move)[0]

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, shifted)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _numbers(value: Column) -> Column:
    """The digits of a value as an array of numbers."""
    return F.transform(F.split(F.regexp_replace(value, r"\D", ""), ""), lambda c: c.cast("int"))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``, the rest as it stands."""
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), r"\D", ""))
    return F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"\d"), F.get(digits, place(i + 1) - 1).cast("string")).otherwise(c)), ""
    )


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of digits, doubling every other one; ``doubled`` is 0 if the last one is doubled, 1 if the one before it."""
    def part(d: Column, i: Column) -> Column:
        return F.when((F.size(digits) - 1 - i) % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    return F.aggregate(F.transform(digits, part), F.lit(0), lambda a, b: a + b)


def _is_card(digits: Column) -> Column:
    issuer = F.get(digits, F.lit(0)) * 10 + F.get(digits, F.lit(1))
    return F.size(digits).between(13, 19) & issuer.isin(list(ISSUERS)) & (_check_sum(digits, 1) % 10 == 0)


def split_cards(run: Column) -> Column:
    """Cuts what :data:`CARDS` found into an array of card numbers and the numbers beside them, such as security codes.

    The longest card number is taken at each place in turn. In a list of many
    numbers some groups in a row pass for a card by chance, so there they count
    only if cards make up half of the list.
    """
    no_text = F.array().cast("array<string>")

    def cut(parts: Column) -> Column:
        def piece(i: Column, n: Column) -> Column:
            return F.array_join(F.slice(parts, i + 1, n), "")

        def is_card(text: Column) -> Column:
            return F.when(text.rlike(CARD), _once(_numbers(text), _is_card)).otherwise(False)

        def step(state: Column, i: Column) -> Column:
            first = F.get(parts, i)
            tried = F.when(F.length(first) >= 13, F.array(F.lit(1))).otherwise(F.array(*map(F.lit, CARD_PARTS)))
            issued = F.substring(first, 1, 2).isin([str(x) for x in ISSUERS])  # most numbers end here
            lengths = F.when(issued, F.filter(tried, lambda n: is_card(piece(i, n))))
            taken = _once(
                F.coalesce(F.get(lengths, F.lit(0)), F.lit(1)),
                lambda n: F.struct(F.concat(state["pieces"], F.array(piece(i, n))).alias("pieces"), (i + n).alias("next")),
            )
            return F.when(i < state["next"], state).otherwise(taken)

        def stretch(state: Column, first: Column) -> Column:
            """A stretch of places: growing one array over a long list would take time with its square."""
            last = F.least(first + _STRETCH, F.size(parts)) - 1
            inner = F.aggregate(F.sequence(first, last), F.struct(no_text.alias("pieces"), state["next"].alias("next")), step)
            return _once(inner, lambda x: F.struct(F.concat(state["pieces"], F.array(x["pieces"])).alias("pieces"), x["next"].alias("next")))

        start = F.struct(F.array().cast("array<array<string>>").alias("pieces"), F.lit(0).alias("next"))
        pieces = F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(_STRETCH)), start, stretch, lambda state: F.flatten(state["pieces"]))
        joined = lambda p: F.size(parts) - F.size(p)  # three of the four groups of a card
        return _once(pieces, lambda p: F.when((F.size(parts) > LIST) & (joined(p) * 8 < F.size(parts) * 3), parts).otherwise(p))

    return _once(F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0)), cut)


def card_pseudonym(value: Column, key: str) -> Column:
    """Permutes all digits but the issuer's two and the last, which becomes the new check digit; null if the number is no card's."""
    def renewed(digits: Column) -> Column:
        body = F.slice(digits, F.lit(3), F.size(digits) - 3)
        new = F.concat(F.slice(digits, 1, 2), permute(body, F.transform(body, lambda _: F.lit(10)), key, "card"))
        return _once(new, lambda n: _refill(value, F.concat(n, F.array((10 - _check_sum(n, 0) % 10) % 10))))

    return _once(_numbers(value), lambda d: F.when(_is_card(d), renewed(d)))


def phone_pseudonym(value: Column, key: str) -> Column:
    """Permutes the last ten digits. Area and exchange begin with 2 to 9 before and after, or with 0 or 1 before and after.

    Null if one begins with 0 or 1 and neither a country code nor brackets mark the number as a telephone number.
    """
    def renewed(digits: Column) -> Column:
        lead = F.slice(digits, F.lit(1), F.size(digits) - 10)
        own = F.slice(digits, -10, 10)
        low = F.transform(own, lambda v, i: F.when(i.isin(0, 3) & (v >= 2), 2).otherwise(0))
        sizes = F.transform(own, lambda v, i: F.when(~i.isin(0, 3), 10).when(v >= 2, 8).otherwise(2))
        new = permute(F.zip_with(own, low, lambda v, a: v - a), sizes, key, "phone")
        valid = value.rlike("^[+(]") | (F.get(own, F.lit(0)) >= 2) & (F.get(own, F.lit(3)) >= 2)
        return F.when(valid, _once(F.concat(lead, F.zip_with(new, low, lambda v, a: v + a)), _into(value)))

    return _once(_numbers(value), renewed)


def address_pseudonym(value: Column, key: str) -> Column:
    """Permutes the four numbers of an IPv4 address; null if one is over 255."""
    parts = F.transform(F.split(value, r"\."), lambda c: c.cast("int"))
    new = permute(parts, F.transform(parts, lambda _: F.lit(256)), key, "address")
    return F.when(F.forall(parts, lambda v: v < 256), F.array_join(F.transform(new, lambda v: v.cast("string")), "."))


def date_pseudonym(value: Column, key: str) -> Column:
    """Permutes a date among those of its century; null if there is no such day, or not in 1900 to 2099."""
    day = F.try_to_date(F.regexp_replace(value, r"\D", "-"), "yyyy-MM-dd")
    out = F.lit(None).cast("string")
    for first, rows, columns in CENTURIES:
        n = F.datediff(day, F.lit(first).cast("date"))
        new = permute(F.array(F.floor(n / columns).cast("int"), n % columns), F.array(F.lit(rows), F.lit(columns)), key, first)
        moved = F.date_add(F.lit(first).cast("date"), _once(new, _in_rows_of(columns)))
        out = F.when((n >= 0) & (n < rows * columns), _once(_numbers(moved.cast("string")), _into(value))).otherwise(out)
    return out


def _in_rows_of(columns: int):
    return lambda v: v[0] * columns + v[1]


def _into(value: Column):
    return lambda digits: _refill(value, digits)


def email_pseudonym(value: Column, key: str) -> Column:
    """Permutes the letters and digits before the @, each among its own kind; the domain stays."""
    name = F.split(F.substring_index(value, "@", 1), "")

    def low(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).otherwise(F.ascii(c))

    def size(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), 10).when(c.rlike("[A-Za-z]"), 26).otherwise(1)

    new = permute(F.transform(name, lambda c: F.ascii(c) - low(c)), F.transform(name, size), key, "email")
    letters = F.zip_with(name, new, lambda c, v: F.when(size(c) > 1, F.char(v + low(c))).otherwise(c))
    return F.concat(F.array_join(letters, ""), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that :data:`ANY` found, runs of numbers cut by :func:`split_cards`; a value that fails its check stays."""
    new = (
        F.when(value.contains("@"), email_pseudonym(value, key))
        .when(value.rlike(f"^{DATE}$"), date_pseudonym(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), address_pseudonym(value, key))
        .when(value.rlike(f"^{PHONE}$"), phone_pseudonym(value, key))
        .otherwise(card_pseudonym(value, key))
    )
    return F.coalesce(new, value)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Replaces the personal values in every text; adds ``n_values``, how many were replaced.

    ``key`` is the secret that the pseudonyms depend on. Returns the columns
    ``keep`` (default: all), the text and ``n_values``, which replaces a column
    of that name. A null text stays null, with 0 values; all rows are returned.
    """
    keep = [c for c in (keep or docs.columns) if c not in (text_column, "n_values")]
    text = F.col("text")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = docs.select(F.struct(*keep).alias("kept") if keep else F.struct(F.lit(0)).alias("kept"), F.col(text_column).alias("text")).withColumn("found", found)
    rows = rows.withColumn("found", F.transform("found", lambda v: F.when(v.rlike(f"^{CARDS}$"), split_cards(v)).otherwise(F.array(v))))
    rows = rows.withColumn("new", F.transform("found", lambda values: F.transform(values, lambda v: pseudonym(v, key))))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(a, F.coalesce(F.array_join(b, ""), F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(F.flatten("found"), F.flatten("new"), lambda a, b: a != b), lambda x: x))
    return rows.select(
        *(["kept.*"] if keep else []), F.when(F.size("new") > 0, joined).otherwise(text).alias(text_column), F.greatest(changed, F.lit(0)).alias("n_values")
    )
