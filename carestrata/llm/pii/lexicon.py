"""Names, titles, street types and alphabets used to detect entities and generate surrogates."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A script's letters for synthetic syllables, plus its common given names and name suffixes by gender."""

    consonants: str
    vowels: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    surname_endings: dict[str, str]
    female_surname: str


SCRIPTS = {
    "Latin": Script(
        "bcdfghjklmnprstvwz",
        "aeiou",
        {
            "female": "Alice Amanda Ana Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Fatima "
            "Greta Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie "
            "Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
            "male": "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques James Javier "
            "John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Raj Richard "
            "Robert Stefan Steven Thomas William Wolfgang",
        },
        {"female": "a ia ina ella ette", "male": "o an us bert win"},
        dict.fromkeys(("female", "male"), "son man ton ley er ez ard"),
        female_surname="(?!)",
    ),
    "Cyrillic": Script(
        "бвгдзклмнпрстф",
        "аеиоу",
        {
            "female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        {"female": "ина ия ана", "male": "ий ан имир"},
        {"female": "ова ина ская", "male": "ов ин ский"},
        female_surname="[ая]$",
    ),
    "Greek": Script(
        "βγδθκλμνπρτφχ",
        "αεηιο",
        {
            "female": "Αικατερίνη Άννα Βασιλική Γεωργία Ειρήνη Ελένη Μαρία Σοφία",
            "male": "Ανδρέας Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος",
        },
        {"female": "ία ίνα ένη", "male": "ίνος άκης έας"},
        {"female": "οπούλου άκη ίδου", "male": "όπουλος άτος ίδης"},
        female_surname="[^ςσ]$",
    ),
}

# Honorifics, grouped by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra госпожа κυρία",
    "male": "Herr Monsieur Mr Señor Sr господин κύριος",
    "unknown": "Dr Prof",
}

# Phrases that mark the next two capitalized words as a person's name, even if the name is not in the lexicon.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "patient name:",
    "regards,",
    "sincerely,",
    "ich heiße",
    "mein Name ist",
    "je m'appelle",
    "me llamo",
    "меня зовут",
    "ονομάζομαι",
)

# Street types by language.
STREET_WORDS = {
    "de": "allee gasse strasse straße",
    "en": "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street",
    "es": "Avenida Calle Paseo",
    "fr": "avenue boulevard impasse rue",
}

# Replacement alphabets by character pattern. The first match applies, and unmatched characters are left unchanged.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": SCRIPTS["Latin"].vowels,
    "[аеёиоуыэюя]": SCRIPTS["Cyrillic"].vowels,
    r"\p{IsCyrillic}": SCRIPTS["Cyrillic"].consonants,
    "[αάεέηήιίοόυύωώ]": SCRIPTS["Greek"].vowels,
    r"\p{IsGreek}": SCRIPTS["Greek"].consonants,
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסקרשת",
    r"\p{IsHan}": "安北春东方光海华江林明南平青山天文西云中",
    r"\p{L}": SCRIPTS["Latin"].consonants,
}
