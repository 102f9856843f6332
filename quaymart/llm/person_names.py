"""Reference data for person names in the Latin, Cyrillic and Greek scripts."""

import hmac

# Common given names that are rarely ordinary words, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Francesca Hannah Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucía Margaret Maria Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah Sophie
        Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Anthony Antoine Bob Carlos Charles Christopher Daniel
        David Diego Edward François George Giovanni Hans Henry Jacques James Javier John Jorge José Joseph Juan
        Jürgen Klaus Matthew Michael Miguel Mohammed Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas
        William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that precede a name.
TITLES = """Dr Frau Herr Herrn Madame Mademoiselle Miss Mlle Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Señorita Sir
    Sr Sra Господин Госпожа Κυρία Κύριος""".split()

# Capitalised words that start a sentence rather than a name when they follow an abbreviation.
SENTENCE_OPENERS = (
    "And But Das Der Die He In It Les Los She That The They This We".split()
)

# Name suffixes that indicate gender.
GENDER_ENDINGS = """a dóttir ev eva o ov ova ová ska ski son
    а ая ев ева ий ин ина ич на ов ова я
    α ά ας η ή ης ής ος ός ου ού""".split()


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a one-to-one mapping from each lowercase given name to another of the same script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping
