"""Business rules and reference data for the reports: dates, species lists and labels."""

from datetime import date

# Cutoff date of the current data release, and the as-of date for jobs that read a data directory.
RELEASE_DATE = date(2026, 8, 31)
# Sightings within this many calendar months before the as-of date count as recent.
RECENT_MONTHS = 6
# Long-term analyses cover these years; earlier records are too sparse to compare.
FIRST_YEAR = 1970
LAST_YEAR = RELEASE_DATE.year
# Collections use midnight on this date, and earlier dates, as placeholders for "date unknown".
MAX_PLACEHOLDER_DATE = date(1901, 1, 1)

# Mammal orders that are reported separately from other mammals, and orders with no native species.
SEPARATE_MAMMAL_ORDERS = ("Chiroptera", "Monotremata")
EXOTIC_MAMMAL_ORDERS = ("Artiodactyla", "Carnivora", "Lagomorpha")

# Conservation statuses included in the at-risk report.
AT_RISK_STATUSES = ("Endangered", "Vulnerable")

# Common name for each class label.
CLASS_DESCRIPTIONS = {
    "Actinopterygii": "fish",
    "Amphibia": "frogs",
    "Arachnida": "spiders",
    "Aves": "birds",
    "Equisetopsida": "plants",
    "Insecta": "insects",
    "Lecanoromycetes": "fungi",
    "Mammalia_Chiroptera": "bats",
    "Mammalia_Monotremata": "echidnas",
    "Mammalia_other": "other mammals",
    "Reptilia": "lizards / reptiles",
}

# Codes of the nest sheet's indicator columns mapped to their labels, in display order.
NEST_TYPES = {
    "BU": "Burrow",
    "CP": "Cup / bowl",
    "CR": "Crevice",
    "CV": "Cavity (tree)",
    "DM": "Dome / oven",
    "HC": "Half cup / shallow",
    "NO": "No nest",
    "O": "Other bird's nest",
    "PL": "Platform",
    "PN": "Pendant / bag / purse",
    "SA": "Saucer",
    "SC": "Scrape",
    "SP": "Sphere / globular",
    "M": "Mound",
}
NEST_SITES = {
    "A": "Bamboo",
    "B": "Building",
    "C": "Stump",
    "G": "Ground",
    "K": "Cactus",
    "N": "Nest",
    "P": "Pole",
    "R": "Rock",
    "S": "Shrub / bush / vine",
    "T": "Tree",
    "W": "Water",
    "Z": "Grass",
}

# Species lists for the forests of south-eastern Australia, used when the caller provides none.
DEFAULT_SPECIES_LISTS = {
    "watch": (
        "Callocephalon fimbriatum",
        "Climacteris erythrops",
        "Cormobates leucophaea",
        "Eopsaltria australis",
        "Ninox strenua",
        "Petauroides volans",
        "Petaurus australis",
        "Petaurus breviceps",
        "Petroica phoenicea",
        "Tyto tenebricosa",
        "Vombatus ursinus",
    ),
    "introduced_species": (
        "Bos taurus",
        "Felis catus",
        "Oryctolagus cuniculus",
        "Sus scrofa",
        "Vulpes vulpes",
    ),
    "introduced_genera": ("Bos", "Felis", "Oryctolagus", "Sus", "Vulpes"),
}

# Scientific name, national status and state status of that region's threatened species.
DEFAULT_STATUSES = (
    ("Callocephalon fimbriatum", "Endangered", "Endangered"),
    ("Ninox strenua", "Not listed", "Vulnerable"),
    ("Petauroides volans", "Endangered", "Endangered"),
    ("Petaurus australis", "Vulnerable", "Vulnerable"),
    ("Scoteanax rueppellii", "Not listed", "Vulnerable"),
    ("Tyto tenebricosa", "Not listed", "Vulnerable"),
)
