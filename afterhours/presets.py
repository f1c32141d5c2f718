"""Named value sets and factors used by the analyses.

Every analysis takes these as overridable parameters; the defaults below are the
values the published reports use.
"""

from __future__ import annotations

# Offence labels counted as firearm incidents (matched exactly, after the
# trailing-blank homicide label is merged into the plain one).
FIREARM_OFFENCES = (
    "Aggravated Assault Firearm",
    "Robbery Firearm",
    "Homicide - Criminal",
)

# Offence labels counted as serious incidents: the firearm set plus these.
SERIOUS_OFFENCES = FIREARM_OFFENCES + (
    "Aggravated Assault No Firearm",
    "Robbery No Firearm",
    "Rape",
    "Other Sex Offenses (Not Commercialized)",
)

# Offence labels kept by the violent-incident filter, exactly as the reports
# spell them: the homicide label appears with and without a trailing blank, and
# the sex-offence label lacks its closing bracket, so the real label never matches.
VIOLENT_OFFENCES = (
    "Thefts",
    "Other Assaults",
    "Aggravated Assault Firearm",
    "Aggravated Assault No Firearm",
    "Robbery Firearm",
    "Robbery No Firearm",
    "Homicide - Criminal",
    "Homicide - Criminal ",
    "Rape",
    "Other Sex Offenses (Not Commercialized",
)

# Label variants merged into one canonical label: (variant, canonical).
OFFENCE_LABEL_MERGES = (("Homicide - Criminal ", "Homicide - Criminal"),)

# Licence types of night-time venues, matched exactly, plus a substring that
# marks any food establishment type.
NIGHT_LICENSE_TYPES = ("Amusement", "Special Assembly Occupancy", "Sidewalk Cafe")
NIGHT_LICENSE_SUBSTRING = "Food Estab"

# The assembly licence type (special assembly occupancy) and the restaurant type.
ASSEMBLY_LICENSE = "Special Assembly Occupancy"
RESTAURANT_LICENSE = "Food Establishment, Retail Permanent Location"
AMUSEMENT_LICENSE = "Amusement"

# Zoning codes where assembly use is allowed by right / by special exception.
BY_RIGHT_CODES = ("CMX-4", "CMX-5", "CA-2", "ICMX")
SPECIAL_EXCEPTION_CODES = ("CMX-2", "CMX-2.5", "CMX-3", "IRMX")

# Wage-tax sectors of the hospitality industry, and the wider comparison set.
HOSPITALITY_SECTORS = (
    "Restaurants",
    "Hotels",
    "Arts, Entertainment, and Other Recreation",
)
COMPARISON_SECTORS = HOSPITALITY_SECTORS + (
    "Retail Trade",
    "Social Services",
    "Pharmaceuticals",
    "Insurance",
    "Professional Services",
)

# Venue grant categories shown on the grant map.
GRANT_CATEGORIES = (
    "Live performing arts organization operator",
    "Live venue operator or promoter",
    "Motion picture theater operator",
    "Museum Operator",
    "Talent representative",
    "Theatrical producer",
)

# Inflation factors by calendar year.  Years without a factor give a missing
# adjusted value.
WAGE_FACTORS_2023 = {
    2014: 1.28, 2015: 1.28, 2016: 1.27, 2017: 1.25, 2018: 1.21, 2019: 1.19,
    2020: 1.18, 2021: 1.12, 2022: 1.03, 2023: 1.0, 2024: 1.0,
}
AMUSEMENT_FACTORS_2023 = {
    2014: 1.28, 2015: 1.28, 2016: 1.27, 2017: 1.25, 2018: 1.21, 2019: 1.19,
    2020: 1.18, 2021: 1.12, 2022: 1.03, 2023: 1.0,
}
# The earlier report's factors, to 2021 dollars.
WAGE_FACTORS_2021 = {
    2014: 1.12, 2015: 1.12, 2016: 1.10, 2017: 1.08, 2018: 1.06, 2019: 1.04,
    2020: 1.01, 2021: 1.0,
}
AMUSEMENT_FACTORS_2021 = {**WAGE_FACTORS_2021, 2022: 1.0}

# Day-part labels: night is 18:00 to 06:59 (hour > 17 or hour < 7).
NIGHT_LABEL = "6PM - 6AM"
DAY_LABEL = "6AM - 6PM"

# Distance, in feet, that counts as "near" a venue.
NEAR_VENUE_FEET = 200.0
