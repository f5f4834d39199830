"""Frequent function words of the languages that quality rules and text
extraction know. Callers may pass other lists."""

COMMON_WORDS = {
    "en": "the of and to a in is that it for on with as was be by this are or an from at not have which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er".split(),
    "fr": "de la le et les des en un une du que est pour qui dans par au il sur ne se pas plus avec ce".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o sus".split(),
}
