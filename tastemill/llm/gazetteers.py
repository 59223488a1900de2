"""Word lists for the PII labelers, in English, French, German and Spanish. Entries are regex fragments."""

# Common given names.
GIVEN_NAMES = """
    Adam Ahmed Alejandro Alice Amanda Andrea Andreas Andrew Anna Anne Antonio Barbara Brian Camille Carlos Carmen
    Catherine Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco François George Hans
    Helen Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Kevin Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel
    Mohammed Monika Nancy Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe Pierre Priya Richard Robert Sabine
    Sarah Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang
"""

# Common family names.
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Clark Davis Dubois Dupont Durand Fernández Fischer Garcia García González Harris
    Hernández Hoffmann Jackson Johnson Jones Khan Kim Kumar Laurent Lee Lefebvre Leroy Lewis López Martin Martínez Meyer
    Miller Moore Moreau Müller Nguyen Patel Pérez Petit Robinson Rodríguez Sánchez Schmidt Schneider Schulz Singh Smith
    Taylor Thompson Wagner Walker Wang Weber Williams Wilson Zhang
"""

# Capitalised words that indicate a place, an institution or ordinary prose rather than a person's name.
NAME_STOPWORDS = """
    Airport And Avenue Bank Bridge Church City College Company County Das Der Die El Foundation Hall Hospital Hotel Inc
    Institute Island La Lake Las Le Les Library License Los Ltd Museum New Park Prize Public River Road Saint San Santa
    School Square Station Street The This University
"""

# Street name suffixes.
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Ct Drive Dr Lane Ln Place Pl Road Rd Street St Terrace Way"

# Common personal email providers.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud live orange outlook proton protonmail web yahoo yandex"

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = (
    "abuse admin contact help info no-?reply postmaster sales support webmaster"
)

# Card number prefixes of the major payment networks.
CARD_PREFIXES = "2[2-7] 3[4-8] 4 5[1-5] 6011 62 65"

# Calling codes of populous countries.
CALLING_CODES = "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58] 21[236] 234 35[1-38] 380 880 97[12]"

# Area codes of toll-free business lines.
TOLL_FREE_CODES = "800 833 844 855 866 877 888"

# IBAN country codes.
IBAN_COUNTRIES = "AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IT LT LU LV MT NL NO PL PT RO SE SI SK TR"

# Context words indicating that the number that follows is not a personal identifier.
NEGATIVE_CUES = """
    build commande facture factura id invoice isbn item model order page part pedido rechnung ref reference release
    section serial sku ticket tracking version versión
"""
