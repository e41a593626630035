"""Replacing personal data and secrets by surrogates of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.store import stored

#: What counts as private, as Java regular expressions.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
CARD = r"(?<![\d-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?![\d-])"
PHONE = (
    r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
)
NATIONAL_ID = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
SECRET = r"(?i:token|secret|password|passwd|pwd|api[_-]?key) ?[=:] ?[\"']?[^\s\"']{8,}"
MALE = r"Mr\.?|Herrn?|Señor|Monsieur|Господин"
FEMALE = r"Mrs\.?|Ms\.?|Miss|Frau|Señora|Madame|Mme|Госпожа"
#: Names like McDonald, O'Brien and Smith-Jones, without a genitive; and the same in capitals.
NAME = r"(?=[\p{L}'’-]*\p{Ll})\p{Lu}(?:\p{L}+|(?=['’]\p{L}{2}))(?:['’-]\p{Lu}\p{L}*|['’]\p{Ll}{3,})*"
CAPITALS = r"\p{Lu}(?:\p{Lu}+|(?=['’]\p{Lu}))(?:['’-]\p{Lu}+)*(?!['’-]?\p{L})"
PERSON = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}) (?:{CAPITALS}(?: {CAPITALS})?|{NAME}(?: {NAME})?)"
#: Any of them. Looking at the first character, or for it, spares most places in a text the longer tests.
PRIVATE = "|".join([
    EMAIL, rf"(?=[\d+(])(?:{ADDRESS}|{CARD}|{PHONE}|{NATIONAL_ID})", rf"(?=A){ACCESS_KEY}", rf"(?=[tspaTSPA]){SECRET}", rf"(?=[MHSFГ]){PERSON}",
])

#: Draws after which a surrogate is lengthened, since real entities may have taken all of its form.
_DRAWS = 8

#: Names that surrogates are made of, by script and gender.
GIVEN = {
    "latin-m": "Adam Bruno David Emil Felix Hugo Ivan Jonas Leo Marco Nils Oscar Paul Simon Victor Walter".split(),
    "latin-f": "Alma Berta Clara Diana Elena Flora Greta Helen Ida Julia Karin Laura Maria Nora Paula Vera".split(),
    "cyrillic-m": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
    "cyrillic-f": "Алла Вера Галина Дарья Елена Жанна Зоя Инна Ксения Лидия Мария Нина Ольга Полина Софья Юлия".split(),
}
SYLLABLES = {
    "latin": "bar bel cor dan del fen gar hol jan kel lin mar nor pel ros tan".split(),
    "cyrillic": "бар бел вор ган дал ден кар кол лин мар нов пел рос сан тар яр".split(),
}


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, r"\D", "")


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string, the last digit counted once."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when((F.length(digits) - i) % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, v: a + v)


def _secret_value(x: Column) -> Column:
    return F.regexp_extract(x, r"[^\s\"'=:]+$", 0)


def _kind(x: Column) -> Column:
    """Kind of an entity mention; null for digits that only look like a card and for secrets already masked."""
    return (
        F.when(x.rlike(f"^(?:{SECRET})$"), F.when(_secret_value(x).rlike(r"[\p{L}\p{N}]"), "secret"))
        .when(x.contains("@"), "email")
        .when(x.rlike(f"^(?:{ADDRESS})$"), "address")
        .when(x.rlike(f"^(?:{CARD})$"), F.when(_luhn(_digits(x)) % 10 == 0, "card"))
        .when(x.rlike(r"^AKIA"), "key")
        .when(x.rlike(f"^(?:{NATIONAL_ID})$"), "national")
        .when(x.rlike(r"^\p{L}"), "person")
        .otherwise("phone")
    )


def _name_key(name: Column) -> Column:
    """A name in one spelling, whatever its case and apostrophe."""
    return F.translate(F.lower(name), "’", "'")


def _script(x: Column) -> Column:
    return F.when(x.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def _given_key(mention: Column) -> Column:
    """Key of the given name in a mention of a person, null if it has none."""
    x = mention["text"]
    gender = F.when(x.rlike(f"^(?:{MALE}) "), "m").otherwise("f")
    name = F.element_at(F.split(x, " "), 2)
    return F.when(F.size(F.split(x, " ")) > 2, F.concat(F.lit("given-"), _script(name), F.lit("-"), gender, F.lit(":"), _name_key(name)))


def _main_key(mention: Column) -> Column:
    """What a mention refers to, whatever its format: kind and canonical form."""
    x, kind = mention["text"], mention["kind"]
    surname = F.element_at(F.split(x, " "), -1)
    return (
        F.when(kind == "person", F.concat(F.lit("surname-"), _script(surname), F.lit(":"), _name_key(surname)))
        .when(kind == "phone", F.concat(F.lit("phone:"), F.substring(_digits(x), -10, 10)))
        .when(kind == "secret", F.concat(F.lit("secret:"), _secret_value(x)))
        .when(kind.isin("card", "national"), F.concat(kind, F.lit(":"), _digits(x)))
        .when(kind.isNotNull(), F.concat(kind, F.lit(":"), F.when(kind == "email", F.lower(x)).otherwise(x)))
    )


def _digest(key: Column, attempt: Column, secret: str) -> Column:
    """What the surrogate of an entity is drawn from."""
    return F.sha2(F.concat(F.lit(secret), F.lit("|"), key, F.lit("|"), attempt.cast("string")), 512)


def _surrogate(key: Column, attempt: Column, digest: Column) -> Column:
    """Replacement for an entity, of its kind, length and script."""
    kind, form = F.substring_index(key, ":", 1), F.expr(f"substring({'`key`'}, instr(`key`, ':') + 1)")

    def draw(i: Column | int) -> Column:
        """The i-th of 63 numbers below 65536 from the digest."""
        at = (F.lit(i) if isinstance(i, int) else i) % 63 * 2 + 1
        return F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int")

    def same_class(text: Column, hexadecimal: bool = False) -> Column:
        def swap(i: Column) -> Column:
            c = F.substring(text, i, F.lit(1))
            return (
                F.when(c.rlike("[0-9]"), (draw(i) % 10).cast("string"))
                .when(c.rlike("[a-z]"), F.char(97 + draw(i) % (6 if hexadecimal else 26)))
                .when(c.rlike("[A-Z]"), F.char(65 + draw(i) % (6 if hexadecimal else 26)))
                .when(c.rlike(r"\p{L}"), F.char(97 + draw(i) % 26))
                .otherwise(c)
            )

        return F.when(F.length(text) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), swap), "")).otherwise("")

    def pick(words: list[str], i: Column | int) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), draw(i) % len(words) + 1)

    def joined(words: list[str], n: Column, by: str) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: pick(words, i)), by)

    random = same_class(form)
    body = F.concat(F.substring(form, 1, 1), F.substring(random, 2, 14))
    check = (10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10
    ending = F.regexp_extract(form, r"\.(com|net|org)$", 1)
    out = (
        F.when(kind == "email", F.concat(
            same_class(F.substring_index(form, "@", 1)), F.lit("@"), joined(SYLLABLES["latin"], F.lit(4), ""),
            F.lit(".example."), F.when(ending == "", "com").otherwise(ending),
        ))
        .when(kind == "address", F.concat_ws(".", (11 + draw(1) % 89).cast("string"), *((1 + draw(2 * i) % 254).cast("string") for i in (2, 3, 4))))
        .when(kind == "card", F.concat(body, check.cast("string")))
        .when(kind == "phone", F.concat((2 + draw(40) % 8).cast("string"), F.substring(random, 2, 30)))
        .when(kind == "key", F.concat(F.lit("AKIA"), F.substring(random, 5, 16)))
        .when(kind == "secret", F.when(form.rlike("^[0-9a-fA-F]+$"), same_class(form, True)).otherwise(random))
    )
    for script, syllables in SYLLABLES.items():
        out = out.when(kind == f"surname-{script}", F.initcap(joined(syllables, attempt + 3, "")))
    for group, names in GIVEN.items():
        out = out.when(kind == f"given-{group}", joined(names, attempt + 1, "-"))
    out = out.otherwise(random)
    # Names grow with every draw.
    extra = F.substring(F.translate(digest, "abcdef", "012345"), F.lit(65), attempt - _DRAWS + 1)
    return F.when((attempt >= _DRAWS) & ~kind.rlike("^(surname|given)-"), F.concat(out, F.lit("-"), extra)).otherwise(out)


def surrogate_table(keys: DataFrame, secret: str) -> DataFrame:
    """``key`` and ``surrogate`` for each distinct entity ``key``.

    No two entities of a kind share a surrogate, and none gets the form of
    another real one: those that would are drawn again until none is left.
    Surrogates drawn ``_DRAWS`` times grow, so there is always room.
    """
    real = stored(keys.select("key").distinct(), "entities")
    # Drawing is slow for such short rows, so they spread over more tasks than their size asks for.
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = F.substring_index("key", ":", 1)
    drawn, attempt, settled = real, 0, None
    while True:
        digests = drawn.repartition(tasks, "key").withColumn("digest", _digest(F.col("key"), F.lit(attempt), secret))
        table = stored(digests.select("key", kind.alias("kind"), _surrogate(F.col("key"), F.lit(attempt), F.col("digest")).alias("surrogate")), "surrogates")
        place = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("key"))
        form = F.concat("kind", F.lit(":"), F.lower("surrogate"))
        checked = table.withColumn("taken", place > 1).join(real.select(F.lower("key").alias("form"), F.lit(True).alias("real")).distinct(), form == F.col("form"), "left")
        if settled is not None:
            checked = checked.join(settled.select("kind", "surrogate", F.lit(True).alias("given")), ["kind", "surrogate"], "left")
            checked = checked.withColumn("taken", F.col("taken") | F.col("given").isNotNull())
        checked = stored(checked.select("key", "kind", "surrogate", (F.col("taken") | F.col("real").isNotNull()).alias("taken")), "checked-surrogates")
        fresh = checked.where("NOT taken").drop("taken")
        settled = fresh if settled is None else settled.unionByName(fresh)
        drawn, attempt = checked.where("taken").select("key"), attempt + 1
        if drawn.isEmpty():
            return settled.select("key", "surrogate")


def _in_format(x: Column, surrogate: Column) -> Column:
    """The surrogate's digits in the places of the mention's last digits; what lengthens it stands behind."""
    whole, surrogate = surrogate, F.substring_index(surrogate, "-", 1)
    skip = F.length(_digits(x)) - F.length(surrogate)

    def place(i: Column) -> Column:
        c = F.substring(x, i, F.lit(1))
        nth = F.length(_digits(F.substring(x, F.lit(1), i))) - skip
        return F.when(c.rlike("[0-9]") & (nth > 0), F.substring(surrogate, nth, F.lit(1))).otherwise(c)

    return F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(x)), place), ""), F.substring(whole, F.length(surrogate) + 1, F.length(whole)))


def _replacement(mention: Column, known: Column) -> Column:
    x, kind = mention["text"], mention["kind"]
    main, given = F.element_at(known, _main_key(mention)), F.element_at(known, _given_key(mention))
    new = (
        F.when(kind.isin("phone", "card", "national"), _in_format(x, main))
        .when(kind == "secret", F.concat(F.substring(x, F.lit(1), F.length(x) - F.length(_secret_value(x))), main))
        .when(kind == "person", F.concat_ws(" ", F.substring_index(x, " ", 1), given, main))
        .otherwise(main)
    )
    return F.coalesce(new, x)


def _names(people: Column, known: Column) -> Column:
    """``name`` and ``surrogate`` of people by full name, then by surname, then by given name."""

    def pair(name: Column, surrogate: Column) -> Column:
        return F.struct(_name_key(name).alias("name"), surrogate.alias("surrogate"))

    def untitled(x: Column) -> Column:
        return F.regexp_replace(x, r"^\S+ ", "")

    full = F.transform(people, lambda m: pair(untitled(m["text"]), untitled(_replacement(m, known))))
    surnames = F.transform(people, lambda m: pair(F.element_at(F.split(m["text"], " "), -1), F.element_at(known, _main_key(m))))
    given = F.transform(people, lambda m: pair(F.element_at(F.split(m["text"], " "), 2), F.element_at(known, _given_key(m))))
    return F.filter(F.array_distinct(F.concat(full, surnames, given)), lambda n: n["surrogate"].isNotNull())


def _without_names(piece: Column, names: Column, pattern: Column) -> Column:
    """A piece of text with all ``names`` in it replaced, also where no title stands before them."""
    new = F.transform(
        F.regexp_extract_all(piece, pattern, F.lit(0)), lambda x: F.get(F.filter(names, lambda n: n["name"] == _name_key(x)), F.lit(0))["surrogate"]
    )
    return F.array_join(F.zip_with(F.split(piece, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_private(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with every private entity in ``text`` replaced, other columns as they are.

    E-mail and IP addresses, phone, card and national numbers, access keys,
    secrets and names after a title, with all other mentions of these names in
    the same text, are replaced by surrogates keyed by ``secret``: of the same kind, format, script and gender, equal wherever the
    entity recurs, and different for different entities. Texts without such
    entities, null and empty texts stay as they are, and so do repeated rows.
    """
    # Kinds are stored with the mentions: told again at each use, they would make up nearly all of the later plans.
    mentions = F.transform(F.regexp_extract_all(F.col(text), F.lit(PRIVATE), F.lit(0)), lambda x: F.struct(x.alias("text"), _kind(x).alias("kind")))
    located = stored(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(text).alias("text_key"),
            mentions.alias("mentions"),
        ),
        "mentions",
    )
    private = F.coalesce(F.size("mentions") > 0, F.lit(False))
    people = F.filter("mentions", lambda m: m["kind"] == "person")
    keys = F.array_compact(F.array_union(F.transform("mentions", _main_key), F.transform(people, _given_key)))
    found = stored(
        located.where(private).select("text_key", F.explode(keys).alias("key")).distinct(),
        "mentioned-entities",
    )
    known = (
        found.join(surrogate_table(found, secret), "key").groupBy("text_key")
        .agg(F.map_from_entries(F.collect_set(F.struct("key", "surrogate"))).alias("known"))
    )
    old = F.col(f"doc.`{text}`")
    new = F.transform("mentions", lambda m: _replacement(m, F.col("known")))
    any_name = F.array_join(F.transform("names", lambda n: F.replace(n["name"], F.lit("'"), F.lit("['’]"))), "|")
    pattern = F.concat(F.lit(r"(?<!\p{L}|\p{L}['’-])(?=\p{Lu})(?iu:"), any_name, F.lit(r")(?!\p{L}|['’-]\p{Lu})"))
    outside = F.split(old, PRIVATE, -1)
    outside = F.when(F.size("names") > 0, F.transform(outside, lambda a: _without_names(a, F.col("names"), F.col("pattern")))).otherwise(outside)
    pieces = F.zip_with(outside, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = F.when(F.col("known").isNull(), old).otherwise(F.array_join(pieces, ""))
    fields = {c: F.col(f"doc.`{c}`").alias(c) for c in docs.columns}
    named = located.where(private).join(known, "text_key", "left").withColumn("names", _names(people, F.col("known"))).withColumn("pattern", pattern)
    changed = named.select(*(fields | {text: replaced.alias(text)}).values())
    return located.where(~private).select(*fields.values()).unionByName(changed)
