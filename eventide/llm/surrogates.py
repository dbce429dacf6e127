"""Keyed surrogates for personal data, built from DataFrame expressions alone.

Detected entities are replaced by made-up ones of the same type and form: digits
stay digits, card numbers keep network and check digit, names keep gender and
script. A surrogate depends on a secret key and the entity only, so an entity has
the same surrogate wherever and however it is written. Surrogates of all distinct
entities are checked against each other and against the entities themselves; an
entity whose surrogate is taken draws again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import stage

# Given names by script and gender, and syllables for surnames of each script.
GIVEN_NAMES = {
    ("latin", "female"): ["Alice", "Beatrice", "Charlotte", "Claudia", "Elizabeth", "Emma", "Hannah", "Julia",
                          "Katherine", "Laura", "Margaret", "Maria", "Mary", "Nicole", "Olivia", "Patricia",
                          "Sarah", "Sophie", "Susan", "Victoria"],
    ("latin", "male"): ["Alexander", "Andrew", "Benjamin", "Charles", "Daniel", "David", "Edward", "Frank",
                        "George", "Henry", "James", "John", "Joseph", "Michael", "Oliver", "Peter", "Richard",
                        "Robert", "Thomas", "William"],
    ("cyrillic", "female"): ["Александра", "Анастасия", "Анна", "Екатерина", "Елена", "Ирина", "Мария", "Наталья",
                             "Ольга", "Татьяна"],
    ("cyrillic", "male"): ["Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Павел",
                           "Сергей", "Юрий"],
}
# Further given names by which people are recognised; surrogates never use them. Names
# that are as often other words or places (May, Mark, Jordan) are left to their context.
KNOWN_NAMES = {
    ("latin", "female"): """Abigail Agnes Aisha Alexandra Alicia Alison Amanda Amelia Amy Ana Andrea Angela Anita Ann Anna
        Anne Annie Antonia Audrey Barbara Beth Betty Brenda Camille Carla Carmen Carol Caroline Carolyn Catherine Cecilia
        Chiara Chloe Christina Christine Cindy Claire Cynthia Deborah Debra Denise Diana Diane Donna Doris Dorothy Edith
        Eileen Elena Eleanor Elisabeth Ella Ellen Emily Erika Esther Eva Evelyn Fatima Fiona Frances Francesca Gabriela
        Giulia Gloria Greta Hazel Heather Heidi Helen Helena Ingrid Irene Isabel Isabella Jacqueline Jane Janet Janice
        Jasmine Jean Jennifer Jessica Joan Joanna Joyce Juana Judith Judy Julie Karen Kathleen Kelly Kimberly Kristin
        Lauren Leila Linda Lisa Louise Lucia Lucy Lydia Madison Marie Marion Marta Martha Megan Melissa Mia Michelle Monica
        Nadia Nancy Natalie Natasha Nina Nora Olga Pamela Paula Pauline Petra Priya Rachel Rebecca Renate Rita Rosa Ruth
        Samantha Sandra Sara Sharon Shirley Silvia Sofia Sophia Stephanie Susanne Sylvia Tanya Teresa Theresa Tina Ursula
        Valentina Valerie Vanessa Vera Veronica Wendy Yasmin Yolanda Yvonne Zoe""".split(),
    ("latin", "male"): """Aaron Adam Adrian Ahmed Alan Albert Alejandro Alex Alfred Ali Andreas Anthony Antonio Arthur Bernard
        Bob Brandon Brian Bruce Bryan Carl Carlos Christian Christopher Claude Craig Daniele Dennis Diego Dmitri Donald
        Douglas Dylan Edgar Eduardo Edwin Eric Erik Ethan Eugene Felix Fernando Francesco Francis Francisco Franz Fred
        Frederick Friedrich Gary Gerald Giovanni Giuseppe Gordon Greg Gregory Hans Harold Harry Hassan Heinrich Howard Hugo
        Ian Ibrahim Igor Ivan Jacob Jakob Jason Javier Jeffrey Jeremy Jerry Jim Joe Joel Johann Johannes Jonathan Jorge Jose
        Joshua Juan Julian Jürgen Justin Karl Keith Kenneth Kevin Klaus Larry Lars Leonard Louis Luca Lucas Luis Lukas Marco
        Marcus Mario Markus Martin Matteo Matthew Max Miguel Mike Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Noah
        Omar Oscar Otto Pablo Patrick Paul Pedro Philip Philippe Pierre Rafael Ralph Raymond Ricardo Roger Roland Ronald Roy
        Russell Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steve Steven Stuart Terry Theodore Timothy Tom
        Tony Vincent Vladimir Walter Wolfgang Zachary""".split(),
    ("cyrillic", "female"): """Алина Алла Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Елизавета Жанна
        Зинаида Инна Кристина Ксения Лариса Лидия Людмила Маргарита Марина Надежда Нина Оксана Полина Раиса Светлана София
        Тамара Юлия Яна""".split(),
    ("cyrillic", "male"): """Анатолий Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим
        Никита Олег Пётр Роман Руслан Семён Станислав Степан Тимофей Фёдор Ярослав""".split(),
}
SYLLABLES = {
    "latin": ["bar", "bel", "cor", "dal", "fen", "gar", "hol", "ker", "lan", "mar", "nor", "pel", "ros", "sel",
              "tor", "win"],
    "cyrillic": ["бар", "бел", "вор", "гор", "дал", "зар", "кол", "лан", "мар", "нор", "пол", "рос", "сел", "тар",
                 "фед", "чер"],
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_ALL_GIVEN = "|".join(n for table in (GIVEN_NAMES, KNOWN_NAMES) for names in table.values() for n in names)
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Frau|Señor|Señora|Monsieur|Madame|Mme|Signor|Signora)\.?"
_INTRODUCED = r"(?i:my name is|name:|named|mein name ist|ich heiße|je m'appelle|me llamo|mi chiamo|меня зовут|имя:)"
# What follows a whole number: no digits or letters, but perhaps an expiry date or a security code.
_CARD_END = r"(?!\w|-(?!\d{2,4}(?!\w))\w)"

# What each type of entity looks like, in the order in which they are tried. All begin
# where a word does; a look at the first characters comes first, which keeps the search fast.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<=[\"'])(?<=(?i:token|secret|password|api_key)\s{0,2}[=:]\s{0,2}[\"'])[A-Za-z0-9+/_-]{16,}",
    "ip": rf"(?=\d)(?<!\w\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "iban": r"(?=[A-Z]{2}\d)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?=\d)(?<!-)\d{3}-\d{2}-\d{4}(?![\w-])",
    # each network's own lengths; what fits the longest may be a shorter number and a code
    "card": (r"(?=[2-6])(?<!-)(?!\d{3}[ -]\d{3}[ -]\d{4}(?!\d))"
             rf"(?:4(?:[ -]?\d){{18}}{_CARD_END}(?!\.\d|[ -]\d{{3}}[ .-]?\d{{4}})|[2456](?:[ -]?\d){{15}}{_CARD_END}(?!\.\d)"
             rf"|3[ -]?[47](?:[ -]?\d){{13}}{_CARD_END}|4(?:[ -]?\d){{12}}{_CARD_END})"),
    "phone": (r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
              r"|(?<!\d[.-])(?:(?:1[ .-])?\d{3}(?<a>[ .-])\d{3}\k<a>\d{4}"
              r"|(?=0(?:[ .-]?\d){8,10}(?!\d))0\d{1,4}(?<b>[ .-])\d{2,4}(?:\k<b>\d{2,4}){1,3}"
              r"|0[1-9]\d{1,3}[ /-]\d{6,8})(?!\w|[.-]\d))"),
    "name": (rf"(?=\p{{Lu}}\p{{Ll}})(?:(?:{_ALL_GIVEN}) \p{{Lu}}\p{{Ll}}{{2,}}(?!\p{{L}})"
             rf"|(?<=\b(?:{_TITLES}|{_INTRODUCED}) )(?!{_TITLES} )\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?(?!\p{{L}}))"),
}
_ANY = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(PATTERNS.values())})"
_CARD_NETWORKS = r"^(4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|6\d{15})$"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten for a valid card number."""
    def value(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda s, x: s + x)


def _without_code(value: Column) -> Column:
    """A mention without the digits that follow a shorter card number in it."""
    def number(digits: int) -> Column:
        start = F.regexp_extract(value, rf"^(4(?:[ -]?\d){{{digits - 1}}})(?!\d)", 1)
        return F.when((start != "") & (_check_sum(_digits(start)) % 10 == 0), start)

    return F.when(value.rlike(r"^4(?:[ -]?\d){15,18}$"), F.coalesce(number(19), number(16), number(13), value)).otherwise(value)


def entity_type(value: Column) -> Column:
    """The type of a detected string; null where it only looks like one, as a number without its check digit."""
    found = F.lit(None).cast("string")
    for name in reversed(PATTERNS):
        fits = value.rlike(rf"^(?:{PATTERNS[name]})$")
        if name == "secret":
            fits = value.rlike(r"^[A-Za-z0-9+/_-]{16,}$") & value.rlike("[A-Za-z]")
        elif name == "card":
            fits = fits & _digits(value).rlike(_CARD_NETWORKS) & (_check_sum(_digits(value)) % 10 == 0)
        elif name == "name":  # without the context in which it was found
            fits = value.rlike(r"^\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?$")
        found = F.when(fits, name).otherwise(found)
    return found


def canonical(kind: Column, value: Column) -> Column:
    """One form for all the ways to write an entity."""
    return (F.when(kind == "email", F.lower(value)).when(kind.isin("card", "ssn"), _digits(value))
            .when(kind == "phone", F.substring(_digits(value), -10, 10))
            .when(kind == "iban", F.replace(value, F.lit(" "))).otherwise(value))


def _number(seed: Column, i: Column | int, below: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(below)).cast("int")


def _same_form(value: Column, seed: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Other digits for digits and other letters for letters, in the same case."""
    def changed(c: Column, i: Column) -> Column:
        letter = F.substring(F.lit(letters), _number(seed, i, len(letters)) + 1, F.lit(1))
        return (F.when(c.rlike(r"^\d$"), _number(seed, i, 10).cast("string"))
                .when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), changed), "")


def _card(value: Column, seed: Column) -> Column:
    body = F.concat(F.substring(value, 1, 2), _same_form(F.substring(value, F.lit(3), F.length(value) - 3), seed))
    return _let(body, lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))


def _name(value: Column, seed: Column, attempt: Column) -> Column:
    def surname(syllables: list[str]) -> Column:
        parts = F.array(*map(F.lit, syllables))
        # more syllables with every few attempts, so that names never run out
        places = F.sequence(F.lit(1), F.lit(3) + F.floor(attempt / 3).cast("int"))
        drawn = F.transform(places, lambda i: F.get(parts, _number(seed, i, len(syllables))))
        return F.initcap(F.array_join(drawn, ""))

    given, cyrillic = F.substring_index(value, " ", 1), value.rlike(r"^\p{IsCyrillic}")

    def renamed(names: list[str], script: str) -> Column:
        other = F.get(F.array(*map(F.lit, names)), _number(seed, 0, len(names)))
        return F.concat_ws(" ", F.when(value.contains(" "), other), surname(SYLLABLES[script]))

    # given names that are not known get one of either gender
    either = {s: [n for (script, _), names in GIVEN_NAMES.items() if script == s for n in names] for s in SYLLABLES}
    out = F.when(cyrillic, renamed(either["cyrillic"], "cyrillic")).otherwise(renamed(either["latin"], "latin"))
    for (script, gender), names in GIVEN_NAMES.items():
        out = F.when(given.isin(names + KNOWN_NAMES[script, gender]), renamed(names, script)).otherwise(out)
    return out


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The replacement of a canonical entity, also in canonical form."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 256)
    return _let(seed, lambda s: _drawn(kind, value, s, attempt))


def _drawn(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    octets = F.concat_ws(".", (_number(seed, 0, 223) + 1).cast("string"), *(_number(seed, i, 256).cast("string") for i in (1, 2, 3)))
    domain_end = F.regexp_extract(value, r"\.[^.]*$", 0)
    email = F.concat(_same_form(F.substring(value, F.lit(1), F.length(value) - F.length(domain_end)), seed), domain_end)
    hexadecimal = value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$")
    return (F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "card", _card(value, seed))
            .when(kind == "iban", F.concat(F.substring(value, 1, 2), _same_form(F.substring(value, F.lit(3), F.length(value)), seed)))
            .when(kind == "name", _name(value, seed, attempt))
            .when((kind == "secret") & hexadecimal, _same_form(value, seed, "abcdef")).otherwise(_same_form(value, seed)))


def _written_as(kind: Column, value: Column, replacement: Column) -> Column:
    """A canonical surrogate with the separators of the entity that it replaces."""
    characters = F.split(value, "")
    kept = F.length(F.regexp_replace(value, r"[\W_]", "")) - F.length(replacement)  # a country code stays

    def placed(c: Column, i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"[\W_]", "")) - kept
        return F.when(c.rlike(r"^\w$") & (at > 0), F.substring(replacement, at, F.lit(1))).otherwise(c)

    return (F.when(kind.isin("card", "ssn", "phone", "iban"), F.array_join(F.transform(characters, placed), ""))
            .otherwise(replacement))


def redrawn_entities(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate collides, with the ``attempt`` that gives a free one.

    ``entities`` has the distinct ``kind`` and ``value`` of all canonical entities.
    Of several with one surrogate the smallest keeps it. A surrogate that is itself
    an entity of the data is never used.
    """
    pending = entities.withColumn("attempt", F.lit(0))
    settled: list[DataFrame] = []
    while True:
        drawn = stage(pending.withColumn("drawn", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt"))), "surrogates")
        best = drawn.groupBy("kind", "drawn").agg(F.min("value").alias("owner"))
        taken = reduce(DataFrame.union, [d.select("kind", "drawn") for d in settled], entities.select("kind", F.col("value").alias("drawn")))
        free = best.join(taken.distinct(), ["kind", "drawn"], "left_anti")
        judged = stage(drawn.join(free, ["kind", "drawn"], "left"), "surrogates")
        won = F.col("owner").isNotNull() & (F.col("owner") == F.col("value"))
        settled.append(judged.where(won))
        pending = judged.where(~won).select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if pending.isEmpty():
            return reduce(DataFrame.union, settled).where("attempt > 0").select("kind", "value", "attempt")


def replace_personal_data(documents: DataFrame, secret_key: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace personal data in whole texts by surrogates; all columns and rows stay.

    Null texts stay null. Texts without personal data stay as they are. Equal
    entities get equal surrogates across all rows, different ones different
    surrogates. Rows with equal or null keys are treated alike.
    """
    column, found = F.col(text), F.regexp_extract_all(F.col(text), F.lit(f"({_ANY})"), F.lit(1))

    def described(mention: Column) -> Column:
        return _let(_without_code(mention), lambda value: _let(entity_type(value), lambda kind: F.struct(
            kind.alias("kind"), canonical(kind, value).alias("value"), value.alias("written"))))

    mentions = stage(documents.select(F.col(key).alias("_key"), F.explode(found).alias("mention"))
                     .select("_key", described(F.col("mention")).alias("entity")).select("_key", "entity.kind", "entity.value")
                     .where("kind is not null").distinct(), "entities")
    redrawn = stage(redrawn_entities(mentions.select("kind", "value").distinct(), secret_key), "redrawn")
    rows = documents.withColumn("_found", found)
    attempt = None
    if not redrawn.isEmpty():
        entry = F.struct(F.concat_ws(" ", "kind", "value"), "attempt")
        by_row = (mentions.join(redrawn, ["kind", "value"]).groupBy("_key")
                  .agg(F.map_from_entries(F.collect_set(entry)).alias("_redrawn")))
        rows = rows.join(by_row, F.col(key).eqNullSafe(F.col("_key")), "left")
        attempt = F.col("_redrawn")

    def written(value: Column, entity: Column) -> Column:
        kind, plain = entity["kind"], entity["value"]
        again = F.lit(0) if attempt is None else F.coalesce(attempt[F.concat_ws(" ", kind, plain)], F.lit(0))
        return _let(surrogate(kind, plain, secret_key, again), lambda new: _written_as(kind, value, new))

    def replaced(value: Column) -> Column:
        return _let(described(value), lambda e: F.when(e["kind"].isNull(), value).otherwise(
            F.concat(written(e["written"], e), F.substring(value, F.length(e["written"]) + 1, F.length(value)))))

    between = F.split(column, _ANY, -1)
    pieces = F.zip_with(between, F.transform("_found", replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(column)
    return rows.withColumn(text, changed).select(*documents.columns)
