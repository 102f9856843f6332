"""Regex patterns for street addresses in English, French, German, Italian and Spanish."""

# Street types, grouped by their position in an address. The examples are fictional.
# 12 Larch Road
STREET_TYPES_AFTER_NAME = (
    "Ave Avenue Blvd Boulevard Crescent Lane Rd Road Street Terrace".split()
)
# 12 rue des Mélèzes
STREET_TYPES_AFTER_NUMBER = "allée avenue boulevard chemin impasse quai rue".split()
# Calle del Alerce, 12
STREET_TYPES_BEFORE_NAME = "Avenida Calle Corso Paseo Piazza Plaza Viale".split()
# Lärchenweg 12, or Lärchener Weg 12
STREET_TYPES_IN_NAME = "allee gasse platz strasse straße weg".split()

# Articles and prepositions that connect the parts of a street name.
PARTICLES = "de dei del della des di du la las le los".split()

_WORD = r"(?:[dl]['’])?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+){0,2}+"
_NAME = rf"(?: (?:(?:{'|'.join(PARTICLES)}) ){{0,2}}{_WORD}){{1,3}}"
# A postal code may follow a house number. A shorter digit group indicates a phone or card number instead.
_NUMBER = r"(?<!\d[.,:])\d{1,5}+[A-Za-z]?+(?![.,:-]\d| \d{1,4}(?!\d))"
_GERMAN_KIND = f"(?i:{'|'.join(STREET_TYPES_IN_NAME)})"

# Require a house number, since a street name alone is a public place rather than a personal address.
ADDRESS_PATTERN = (
    rf"(?=\d){_NUMBER}(?:{_NAME} (?:{'|'.join(STREET_TYPES_AFTER_NAME)})|,? (?i:{'|'.join(STREET_TYPES_AFTER_NUMBER)}){_NAME})"
    rf"|(?=\p{{Lu}})(?:(?:{'|'.join(STREET_TYPES_BEFORE_NAME)}){_NAME},?"
    rf"|{_WORD}(?:(?<=[\p{{L}}-]{{4}}{_GERMAN_KIND})|(?<=\p{{L}}{{3}}er) (?=\p{{Lu}}){_GERMAN_KIND})) {_NUMBER}"
)

# Match the generic part of a lowercase address word, which is preserved because it doesn't identify a location.
_COMMON_WORDS = "|".join(
    [
        *STREET_TYPES_AFTER_NAME,
        *STREET_TYPES_AFTER_NUMBER,
        *STREET_TYPES_BEFORE_NAME,
        *PARTICLES,
    ]
).lower()
COMMON_PART_PATTERN = f"^(?:{_COMMON_WORDS})$|(?:{'|'.join(STREET_TYPES_IN_NAME)})$"
