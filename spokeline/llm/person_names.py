"""Detect person names in text and generate surrogates of the same gender and script.

A name is recognized after a title, or as a common given name followed by a surname. Once detected, its
parts are replaced everywhere in that text, so "Mary Miller" and a later "Miller" stay consistent.
"""

import unicodedata
from collections.abc import Collection, Iterator

import regex

from spokeline.llm.identifiers import KeyedRandom

# The roles of a word in a name. A given name's role is its gender.
FEMALE, MALE, EITHER = "female", "male", "either"
SURNAME = "surname"
FEMALE_SURNAME = "female surname"

# Common given names by script and gender, used both for detection and as surrogates.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Isabel Jane "
        "Jennifer Jessica Julia Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("LATIN", MALE): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Edward François George Hans Jacques James Javier John "
        "Joseph José Juan Klaus Luis Matthew Michael Paul Peter Pierre Richard Robert Thomas William Wolfgang"
    ).split(),
    ("LATIN", EITHER): "Alex Avery Casey Dominique Jamie Morgan Riley Robin".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей Тарас".split(),
    ("CYRILLIC", EITHER): "Валя Женя Саша".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
# Titles by the gender they indicate.
TITLES = {
    FEMALE: "Mrs. Mrs Ms. Ms Frau Madame Mme Señora Sra. г-жа госпожа пані κυρία".split(),
    MALE: "Mr. Mr Herr Herrn Monsieur Señor Sr. г-н господин пан κύριος".split(),
    EITHER: "Dr. Mx. Prof.".split(),
}
# Synthetic names consist of a stem, any number of syllables, and an ending.
_STEMS = {
    "LATIN": "Ash Bar Bel Brad Cal Dal El Fair Gar Hal Kings Lang Mar Nor Pem Red Stan Thorn Wal Win".split(),
    "CYRILLIC": "Бел Волк Гром Дуб Ерм Жук Зим Карп Лес Мороз Орл Рыб Сокол Тих Фрол Чиж".split(),
    "GREEK": "Αλεξ Αντων Βασιλ Γεωργ Δημητρ Ηλι Μιχαλ Νικολ Παυλ Πετρ".split(),
}
# The vowels and consonants used in those syllables.
_SYLLABLE_LETTERS = {
    "LATIN": ("aeio", "dlmnrstv"),
    "CYRILLIC": ("аеио", "вдлмнрст"),
    "GREEK": ("αειο", "δκλμνρστ"),
}
# Surname endings as (male, female) pairs.
_SURNAME_ENDINGS = {
    "LATIN": [
        (ending, ending)
        for ending in "berg by den field ford ham ley mont son ton wick wood".split()
    ],
    "CYRILLIC": [("ов", "ова"), ("ев", "ева"), ("ин", "ина"), ("ский", "ская")],
    "GREEK": [("όπουλος", "οπούλου"), ("άκης", "άκη"), ("ίδης", "ίδου")],
}
_GIVEN_ENDINGS = {
    "LATIN": {
        FEMALE: "ella etta ia ina issa".split(),
        MALE: "bert ian o ric us".split(),
        EITHER: "en ey is".split(),
    },
    "CYRILLIC": {
        FEMALE: "ана ея иса ия".split(),
        MALE: "ан ей ий ослав".split(),
        EITHER: "еня уша".split(),
    },
    "GREEK": {
        FEMALE: "ία ίνα ούλα".split(),
        MALE: "έας ίνος ίων".split(),
        EITHER: "ής ώ".split(),
    },
}
# Switch to a larger name pool each time this many attempts have collided.
_ATTEMPTS_PER_NAME_POOL = 4

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_TITLE_PATTERN = "|".join(title.replace(".", r"\.") for title in _GENDER_BY_TITLE)
_GIVEN_NAME_PATTERN = "|".join(_GENDER_BY_NAME)
_NAME_WORD_PATTERN = rf"(?!(?:{_TITLE_PATTERN}) )(?:O['’]|Ma?c)?\p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?(?!\w)"
_NAME_PATTERN = regex.compile(
    rf"(?<!\w)(?:(?:(?P<title>{_TITLE_PATTERN}) ){{1,3}}(?:(?P<given>{_NAME_WORD_PATTERN}) )?|(?:(?P<given>{_GIVEN_NAME_PATTERN}) ){{1,2}})"
    rf"(?:\p{{Lu}}\. )?(?P<surname>{_NAME_WORD_PATTERN})"
)

# An RE2 prefilter that matches every text containing a name.
NAME_PREFILTER_PATTERN = rf"(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) \p{{Lu}}"


def find_name_mentions(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Yield (start, end, mention, normalized value, role) for every name part in a text.

    Surnames are normalized to their male form, so family members share one value.
    """
    parts = _extract_name_parts(text)
    if not parts:
        return
    parts = {word.upper(): part for word, part in parts.items()} | parts
    for match in regex.finditer(r"(?<!\w)\L<words>(?!\w)", text, words=list(parts)):
        yield *match.span(), match[0], *parts[match[0]]


def generate_name_surrogate(
    secret: bytes, value: str, roles: Collection[str], attempt: int
) -> str:
    """Generate a surrogate name for a value that has the given `roles` in the corpus.

    Common given names are tried first. Later attempts fall back to synthetic names with increasingly many syllables.
    """
    rng = KeyedRandom(secret, "name", value, attempt)
    pool_index = attempt // _ATTEMPTS_PER_NAME_POOL
    script = _detect_script(value)
    if script not in _STEMS:
        return rng.look_alike(value + value[-1] * pool_index)
    if set(roles) <= {SURNAME, FEMALE_SURNAME}:
        return (
            _generate_stem(rng, script, pool_index)
            + rng.pick(_SURNAME_ENDINGS[script])[0]
        )
    genders = set(roles) & {FEMALE, MALE}
    gender = genders.pop() if len(genders) == 1 else _GENDER_BY_NAME.get(value, EITHER)
    if pool_index:
        return _generate_stem(rng, script, pool_index - 1) + rng.pick(
            _GIVEN_ENDINGS[script][gender]
        )
    return rng.pick(
        GIVEN_NAMES.get((script, gender))
        or GIVEN_NAMES[script, FEMALE] + GIVEN_NAMES[script, MALE]
    )


def render_name(mention: str, role: str, surrogate: str) -> str:
    """Format a surrogate to match the gendered form and letter case of the original mention."""
    if role == FEMALE_SURNAME:
        endings = _SURNAME_ENDINGS.get(_detect_script(surrogate), ())
        female_forms = (
            surrogate.removesuffix(male) + female
            for male, female in endings
            if surrogate.endswith(male)
        )
        surrogate = next(female_forms, surrogate)
    return surrogate.upper() if mention.isupper() else surrogate


def _extract_name_parts(text: str) -> dict[str, tuple[str, str]]:
    """Map each name part to its normalized value and role, using the first mention that indicates a gender."""
    parts: dict[str, tuple[str, str]] = {}
    for match in _NAME_PATTERN.finditer(text):
        given_names = match.captures("given")
        gender_hints = [
            *map(_GENDER_BY_TITLE.get, match.captures("title")),
            *map(_GENDER_BY_NAME.get, given_names),
        ]
        gender = next((hint for hint in gender_hints if hint in (FEMALE, MALE)), EITHER)
        matched_parts = {
            match["surname"]: _normalize_surname(match["surname"], gender)
        } | {word: (word, gender) for word in given_names}
        for word, part in matched_parts.items():
            if word not in parts or parts[word][1] in (EITHER, SURNAME):
                parts[word] = part
    return parts


def _normalize_surname(surname: str, gender: str) -> tuple[str, str]:
    for male, female in _SURNAME_ENDINGS.get(_detect_script(surname), ()):
        if male != female and surname.endswith(female) and gender != MALE:
            return surname.removesuffix(female) + male, FEMALE_SURNAME
    return surname, FEMALE_SURNAME if gender == FEMALE else SURNAME


def _generate_stem(rng: KeyedRandom, script: str, num_syllables: int) -> str:
    return rng.pick(_STEMS[script]) + "".join(
        map(rng.pick, _SYLLABLE_LETTERS[script] * num_syllables)
    )


def _detect_script(word: str) -> str:
    return unicodedata.name(word[0], "").partition(" ")[0]
