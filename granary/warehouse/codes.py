"""Named constants for the publisher's year range and its area, item and element codes."""

FIRST_YEAR = 1961
LAST_YEAR = 2025

# Areas. World and continent totals are stored alongside their members, not computed by summing them.
WORLD = 5000
AFRICA = 5100
AMERICAS = 5200
ASIA = 5300
EUROPE = 5400
OCEANIA = 5500
CONTINENTS = (AFRICA, AMERICAS, ASIA, EUROPE, OCEANIA)
CONTINENT_NAMES = ("Africa", "Americas", "Asia", "Europe", "Oceania")
REGIONS = (WORLD, *CONTINENTS)

# Aggregate areas: a dedicated code range, plus two composites with codes in the country range.
AGGREGATE_CODE_RANGE = (5000, 9999)
COMPOSITE_AREAS = (351, 420)

# Items of the production and price domains. Numeric codes >= FIRST_GROUP_CODE are commodity groups.
WHEAT = "15"
RICE = "27"
MAIZE = "56"
POTATOES = "116"
SOYA_BEANS = "236"
CATTLE = "866"
COW_MILK = "882"
SHEEP = "976"
GOATS = "1016"
PIGS = "1034"
PIG_MEAT = "1035"
CHICKENS = "1057"
HEN_EGGS = "1062"
CEREALS = "1717"
MEAT = "1765"
MILK = "1780"
BOVINE_MEAT = "1806"
SHEEP_AND_GOAT_MEAT = "1807"
POULTRY_MEAT = "1808"
FIRST_GROUP_CODE = 1700
STAPLE_CEREALS = (WHEAT, RICE, MAIZE)

# Elements of the production and price domains.
HEAD = 5111
THOUSAND_HEAD = 5112
HECTARES = 5312
KG_PER_HECTARE = 5412
TONNES = 5510
USD_PER_TONNE = 5532
