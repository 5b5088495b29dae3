"""Personal data replaced by surrogates that keep type, script and format.

Recognised: e-mail addresses, telephone, card, account (IBAN) and social security
numbers, IPv4 addresses, names after a form of address, and credentials (access
keys; values given to a password, token, secret or key).  Everything else in a
text stays as it is, character by character.

A surrogate is the value of a keyed permutation over all values of the same
format: letters become letters of the same alphabet, case and kind (vowel or
consonant), digits become digits, a card's check digit is computed anew, and
separators stay.  A permutation maps distinct values to distinct surrogates, so no two
people merge, and it never maps a value to itself.  It depends on the key and the
value alone, so one value has the same surrogate in every document and on every
machine, however it is spaced or capitalised.  The form of address stays.  Every
word of a name has its own surrogate, so a surname is recognised with and without
given names; listed given names are exchanged within their gender and script.  :func:`collisions` checks
distinctness over a whole corpus.

A null text stays null and has no entities.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Given names by gender and script; a name is exchanged for another of its own row.
GIVEN_NAMES = {
    "female": """Abigail Adele Agnes Alexandra Alice Alicia Alison Amanda Amelia Amelie Amy Ana Andrea Angela Anita Anna Anne Annette Antonia Ashley Astrid
        Barbara Beatrice Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Charlotte Chloe Christina Christine Clara Claire Claudia Cristina Cynthia
        Deborah Denise Diana Dolores Donna Dorothy Elena Elisabeth Elizabeth Emily Emma Erika Esther Eva Evelyn Florence Frieda Gabriele Gisela Gloria Grace Greta
        Hannah Heidi Heike Helen Helga Ines Ingrid Irene Isabel Isabelle Jacqueline Jane Janet Jennifer Jessica Joan Johanna Judith Julia Julie Karen Karin Katharina Kimberly
        Laura Lena Linda Lisa Louise Lucia Lucy Manon Margaret Maria Marie Marta Martina Mary Melissa Michelle Monica Monika Nancy Natalie Nicole Nina Olivia
        Pamela Patricia Paula Petra Pilar Rachel Rebecca Renate Rosa Rosario Ruth Sabine Sandra Sara Sarah Sharon Silvia Sophia Sophie Stephanie Susan Susanne Sylvie
        Teresa Theresa Ursula Valerie Veronica Victoria Virginia""".split(),
    "male": """Aaron Adam Adrian Alain Alan Albert Alberto Alejandro Alexander Alfred Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brian Bruno
        Carlos Charles Christian Christoph Christopher Claude Daniel David Dennis Diego Dieter Dominik Donald Douglas Edward Emil Enrique Eric Ernst Felix Fernando Francisco Frank Franz
        Gary George Georg Gerald Gerhard Guillaume Hans Harold Heinrich Helmut Henri Henry Hugo Ignacio Jack Jacob Jacques James Jason Javier Jean Jeffrey Joachim Johann John Jonas Jonathan Jorge Jose Joseph Juan
        Karl Kenneth Kevin Klaus Larry Laurent Leon Louis Luis Lukas Manuel Marc Marcel Mark Martin Matthew Matthias Michael Michel Miguel Nicholas Nicolas
        Oliver Oscar Otto Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralph Raymond Richard Robert Roger Ronald Rudolf Ryan Samuel Scott Sebastian Simon Stefan Stephen Steven
        Theo Thomas Timothy Tobias Ulrich Victor Vincent Walter Werner William Wolfgang Xavier Yves""".split(),
    "female Cyrillic": "Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Евгения Екатерина Елена Зоя Ирина Ксения Лариса Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана Софья Тамара Татьяна Юлия".split(),
    "male Cyrillic": "Александр Алексей Анатолий Андрей Антон Борис Вадим Валерий Василий Виктор Виталий Владимир Григорий Денис Дмитрий Евгений Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Юрий".split(),
    "female Greek": "Αγγελική Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα".split(),
    "male Greek": "Αθανάσιος Αλέξανδρος Ανδρέας Αντώνιος Βασίλειος Γεώργιος Δημήτριος Εμμανουήλ Ιωάννης Κωνσταντίνος Μιχαήλ Νικόλαος Παναγιώτης Σπυρίδων Χρήστος".split(),
}
_GIVEN = {name.lower(): (row, i) for row in GIVEN_NAMES.values() for i, name in enumerate(row)}
#: Forms of address that announce a name.
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
#: Words inside a name that are no names themselves; they stay.
PARTICLES = "von van vom zu zur zum der den dem de del della dei di da do dos das du des la le las los el y e af av al bin ibn ben ter ten te".split()
#: Alphabets whose letters are exchanged among themselves.
ALPHABETS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]


def _other_letters() -> list[str]:
    """All other letters of these scripts, by script and case.  Small letters without
    a capital of their own, such as the German sharp s, are exchanged among themselves."""
    known, found = set("".join(ALPHABETS)), {}
    for first, end in ((0xC0, 0x250), (0x370, 0x400), (0x400, 0x530)):
        for c in map(chr, range(first, end)):
            if c.isalpha() and c not in known:
                kind = (first, c.isupper()) if c.swapcase().swapcase() == c and len(c.swapcase()) == 1 and c.swapcase() != c else "no capital"
                found[kind] = found.get(kind, "") + c
    return list(found.values())


_PLACE = {c: (a, i) for a in [*ALPHABETS, *_other_letters()] for i, c in enumerate(a)}
_HEX = {c: ("0123456789abcdef", i) for i, c in enumerate("0123456789abcdef")}

_TITLE = rf"(?:{'|'.join(TITLES)})\b"
_CAPITAL = "".join(c for c in map(chr, range(0x530)) if c.isupper())
#: A capitalised word or an initial, without the ending of a possessive.
_NAME = rf"(?!{_TITLE})(?:[dl]['’])?[{_CAPITAL}](?:\.(?= ?[{_CAPITAL}])|\w*(?:['’-](?!s\b)\w+)*)"
_PARTICLE = rf"(?:{'|'.join(PARTICLES)})"
#: National numbers: pairs (French), area code and number (German, British), and nine digits (Spanish).
_NATIONAL = (
    r"0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}"
    r"|(?:\(0\d{1,4}\) ?|0\d{2,4}(?: ?[/-] ?| ))(?=(?:[ -]?\d){5,9}(?![ -]?\d))\d+(?:[ -]\d+)*"
    r"|[6-9]\d\d(?: \d{3} \d{3}| \d\d \d\d \d\d)(?! ?\d)"
)

PATTERNS = {
    "email": r"(?<![\w.+'%&-])[\w.+'%&-]*\w[+_-]*@[\w-]+(?:\.[\w-]+)*\.(?:xn--[\w-]+|[^\W\d_]{2,})",
    "credential": r"\bAKIA[A-Z0-9]{16}\b|(?i:\b(?:password|passwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?)[^\s\"']{6,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": rf"(?<![\d+])(?<!\d[.,/-])(?:{_NATIONAL})(?!\d)|" r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "name": rf"\b{_TITLE}\.?(?:\s+{_TITLE}\.?)*\s+(?:{_PARTICLE} )*{_NAME}(?: ?(?:(?<=\.)|(?<= ))(?:{_PARTICLE} )*{_NAME})*",
}
FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Every pattern needs one of these; texts without any are left alone at once.
HINT = re.compile(rf"[@\d]|(?i:passw|token|secret|key)|\b(?:{'|'.join(TITLES)})\b")


class Permutation:
    """Keyed permutations of number sequences whose i-th number is below
    ``sizes[i]``: a Feistel network over the two halves of the sequence."""

    ROUNDS = 6

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, values: list[int], sizes: list[int], purpose: str, backwards: bool) -> list[int]:
        values, half = list(values), len(values) // 2
        for turn in range(self.ROUNDS)[:: -1 if backwards else 1]:
            to, of = (range(half), range(half, len(values))) if turn % 2 else (range(half, len(values)), range(half))
            seen = f"{purpose} {turn} {sizes} {[values[i] for i in of]}".encode()
            noise = hashlib.shake_256(self.key + b"\0" + seen).digest(8 * len(to))
            for n, i in enumerate(to):
                shift = int.from_bytes(noise[8 * n : 8 * n + 8], "big")
                values[i] = (values[i] + (-shift if backwards else shift)) % sizes[i]
        return values

    def __call__(self, values: list[int], sizes: list[int], purpose: str) -> list[int]:
        """Another sequence, never ``values`` itself: undo the mixing, count one
        on, and mix again, so all values lie on one cycle."""
        plain = self._mix(values, sizes, purpose, True)
        for i, size in enumerate(sizes):
            plain[i] = (plain[i] + 1) % size
            if plain[i]:
                break
        return self._mix(plain, sizes, purpose, False)


def _check_digit(digits: list[int]) -> int:
    """The last digit that makes a card number valid (Luhn)."""
    doubled = [2 * d if i % 2 == 0 else d for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str):
        self.permute = Permutation(key.encode())

    def letters(self, text: str, purpose: str, places: dict = _PLACE) -> str:
        """``text`` with every letter and digit exchanged within its alphabet."""
        at = [i for i, c in enumerate(text) if c in places]
        if not at:
            return text
        found = [places[text[i]] for i in at]
        out = list(text)
        for i, (alphabet, _), value in zip(at, found, self.permute([p for _, p in found], [len(a) for a, _ in found], purpose), strict=True):
            out[i] = alphabet[value]
        return "".join(out)

    def digits(self, text: str, purpose: str, fixed: int = 0) -> str:
        """``text`` with its digits after the first ``fixed`` ones exchanged;
        how they are grouped plays no part in the choice."""
        digits = re.sub(r"\D", "", text)
        new = self.letters(digits[fixed:], purpose + digits[:fixed])
        while not fixed and digits[0] != "0" and new[0] == "0":  # numbers with a leading zero are a format of their own
            new = self.letters(new, purpose)
        rest = iter(digits[:fixed] + new)
        return re.sub(r"\d", lambda _: next(rest), text)

    def name_part(self, name: str) -> str:
        """The surrogate of one word of a name, wherever in the name it stands."""
        low = name.lower()
        if low in _GIVEN:
            row, i = _GIVEN[low]
            new = row[self.permute([i], [len(row)], "given")[0]]
            return new.upper() if name.isupper() else new
        new = self.letters(low, "family")
        while new in _GIVEN:  # listed names are surrogates of listed names only
            new = self.letters(new, "family")
        return "".join(b.upper() if a.isupper() else b for a, b in zip(name, new, strict=True)) if len(new) == len(name) else new

    def name(self, text: str) -> str:
        keep = {*TITLES, *PARTICLES}
        return re.sub(r"[\w'’]+", lambda part: part[0] if part[0] in keep else self.name_part(part[0]), text)

    def __call__(self, kind: str, text: str) -> str:
        """The surrogate of an entity of one of the kinds of :data:`PATTERNS`."""
        if kind == "email":
            user, _, domain = text.lower().partition("@")
            place, _, top = domain.rpartition(".")
            both = self.letters(f"{user}@{place}", "email")
            return f"{both}.{top}"
        if kind == "ip":
            return ".".join(map(str, self.permute([int(x) for x in text.split(".")], [256] * 4, "ip")))
        if kind == "card":
            digits = [int(c) for c in text if c.isdigit()]
            error = (digits[-1] - _check_digit(digits[:-1])) % 10
            new = [int(c) for c in self.letters("".join(map(str, digits[:-1])), f"card{error}")]
            rest = iter([*new, (_check_digit(new) + error) % 10])
            return re.sub(r"\d", lambda _: str(next(rest)), text)
        if kind == "phone":
            return self.digits(text, "phone", 1 if re.match(r"\+|\(?0", text) else 0)
        if kind == "ssn":
            return self.digits(text, "ssn")
        if kind == "name":
            return self.name(text)
        if kind == "iban":
            return text[:2] + self.letters(text[2:], "iban" + text[:2])
        head = re.match(r"AKIA|[^=:]*[=:]\s*[\"']?", text)[0]
        value = text[len(head) :]
        return head + self.letters(value, "credential", _HEX if all(c in _HEX for c in value) else _PLACE)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the text with surrogates, and entities:
    each one's kind, its surrogate, where that begins in the new text
    (characters), and a keyed digest of the original value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogate = Surrogates(key)
        for batch in batches:
            texts, entities = [], []
            for value in batch.column(1):
                text, found = value.as_py(), []
                if text and HINT.search(text):
                    out, end, size = [], 0, 0
                    for match in FINDER.finditer(text):
                        new = surrogate(match.lastgroup, match[0])
                        size += match.start() - end
                        plain = re.sub(r"[\W_]", "", match[0]).lower()
                        digest = hashlib.blake2b(plain.encode(), key=key.encode()[:64], digest_size=8).hexdigest()
                        found.append({"kind": match.lastgroup, "surrogate": new, "start": size, "original_digest": digest})
                        out += [text[end : match.start()], new]
                        size, end = size + len(new), match.end()
                    text = "".join(out) + text[end:]
                texts.append(text)
                entities.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(entities, entity)], names=["doc_id", "text", "entities"])

    entity = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string()), ("start", pa.int32()), ("original_digest", pa.string())]))
    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {ids}, text string, entities array<struct<kind:string,surrogate:string,start:int,original_digest:string>>"
    )


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original value, or the reverse:
    empty if distinctness and coreference are preserved."""
    entity = replaced.select(F.explode("entities").alias("e")).select("e.kind", "e.original_digest", F.lower(F.regexp_replace("e.surrogate", r"[\W_]", "")).alias("surrogate")).distinct()
    merged = entity.groupBy("kind", F.col("surrogate").alias("value")).count().filter("count > 1")
    parted = entity.groupBy("kind", F.col("original_digest").alias("value")).count().filter("count > 1")
    return merged.union(parted)
