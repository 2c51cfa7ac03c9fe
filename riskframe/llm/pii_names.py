"""Word lists and alphabets for detecting names and addresses and generating their surrogates."""

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
        Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sandra Sarah Sofia Sophie
        Susan
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Brian Carlos Charles Christopher Daniel David Edward
        François George Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis
        Matthew Michael Miguel Mohammed Nicolas Oliver Paul Peter Pierre Richard Robert Stefan
        Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
    """.split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Titles that precede a surname.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Common Chinese and Korean family names, which precede the given name.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"
HANGUL_FAMILY_NAMES = "김이박최정강조윤장임한오서신권황안송"

# Street types that follow the street name, precede it, or are appended to it without a space.
STREET_TYPE_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St".split()
)
STREET_TYPE_PREFIXES = (
    "allée avenida avenue boulevard calle chemin paseo plaza rue".split()
)
STREET_ENDINGS = "allee gasse platz strasse straße weg".split()

# Surname suffixes that indicate gender and are therefore preserved.
GENDERED_ENDINGS = """
    dóttir eva ev ova ová ov ska ski son ая ева ев ий ина ин ова ов ας ης ος ου
""".split()

# Maps each regex character class to its replacement characters. The first matching class is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiou]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áäéèíóöúü",
    r"\p{IsLatin}": "bcdfghklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[άέήίόύώ]": "άέήίόύώ",
    "[αεηιουω]": "αεηιουω",
    r"\p{IsGreek}": "βγδθκλμνπρστφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "אבגדהזחטלסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवस",
    r"\p{IsHangul}": "김이박최정강조윤장임",
    r"\p{IsHiragana}": "あいうえおかきくけこ",
    r"\p{IsKatakana}": "アイウエオカキクケコ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周",
    r"\p{L}": "bcdfghklmnprstvwz",
}
