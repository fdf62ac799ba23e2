"""Word lists and alphabets for detecting and pseudonymizing person names and addresses."""

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "alice amelia andrea anna barbara camille carmen charlotte chloé claire "
    "claudia elena elizabeth emily emma fatima hannah helen isabel jane jennifer jessica julia "
    "karen katharina laura linda lisa lucía margaret maria marie marta mary monika nathalie olivia "
    "patricia petra priya sabine sarah sofia sophie susan ursula",
    (
        "latin",
        "male",
    ): "ahmed alejandro alexander andreas andrew antonio carlos charles "
    "christopher daniel david diego edward françois george hans henry jacques james javier john "
    "josé joseph juan jürgen klaus louis lucas luis manuel matthew michael miguel mohammed nicolas "
    "pablo paul peter philippe pierre richard robert stefan thomas william wolfgang",
    (
        "cyrillic",
        "female",
    ): "анастасия анна дарья екатерина елена ирина мария наталья ольга "
    "светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей борис владимир дмитрий иван максим михаил "
    "николай павел сергей",
    ("greek", "female"): "αικατερίνη άννα βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
}

# Honorifics. Capitalized words that follow one are treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Self-introductions. Capitalized words that follow one are treated as the speaker's name.
INTRODUCTIONS = ("my name is", "ich heiße", "mein Name ist", "je m'appelle", "me llamo")

# Particles in person and street names. Preserved in surrogates.
PARTICLES = "da de del della den der des di du la las le los van von".split()

# Street types by language; the German ones are suffixes. Preserved in surrogates.
STREET_TYPES = {
    "de": "allee gasse strasse straße".split(),
    "en": "Avenue Boulevard Lane Road Street".split(),
    "es": "Avenida Calle Paseo Plaza".split(),
    "fr": "avenue boulevard impasse rue".split(),
}

# Gendered name suffixes, longer ones first. Preserved in surrogates.
GENDERED_ENDINGS = tuple(
    "ская ский ова ева ина ов ев ин ová ska ski ου ος ης ας a o а я".split()
)

# Classes of interchangeable characters: digits, then vowels and consonants by script.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çćčłńñřśšźżž",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
