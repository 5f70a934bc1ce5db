"""A small seed dataset of labelled URLs. The sites are synthetic and use reserved domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Site names from common blocklist categories: gambling, drugs, adult, advertising, spam, fraud.
_BLOCKED_SITES = """
    royal-casino casino-bonus casinoroyal24 live-casino-slots casino-jackpot win-big-slots
    spin-and-win poker-win pokerbonus best-bets sportsbets365 bets-online free-spins betting-tips
    lucky-lottery lotto-jackpot roulette-wins
    diet-pills pills-online buy-pills-now pillshop cheap-meds cheap-pharmacy norx-pharmacy
    cheap-steroids
    xxx-videos xxxcams adult-cams adultdating free-porn pornclips escort-girls vip-escorts
    ads-server adserver popup-ads click-ads click-tracker ad-tracking
    spam-mailer spam-links bulk-spam link-farm click-farm
    free-money fast-cash-loans payday-loans cheap-replica claim-your-prize crypto-doubler
    verify-your-login warez-cracks keygen-cracks
""".split()

# Benign site names in several languages, following the same naming patterns.
_ALLOWED_SITES = """
    city-library citycouncil river-museum open-science physicsnotes mathforum history-archive
    daily-herald northern-times weather-service gardening recipes-for-two birdwatchers
    hiking-trails university school-of-music developer-docs kernelwiki health-ministry
    childrens-hospital chess-club railway-timetable theatre poetry-journal
    stadtbibliothek wetterdienst heimat-verein hochschule kochrezepte tageszeitung
    bibliotheque meteo-regionale cuisine-maison lycee-victor journal-du-soir randonnee
    biblioteca el-diario recetas-caseras ayuntamiento museo-del-mar senderismo
    annasblog okonomi-kitchen mwangi-photo zephyrlabs quillandink
    town-choir sailing astronomy-club woodworking translators
""".split()

_SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
_DOMAINS = ("example.com", "example.org", "example.net")
_PATHS = ("/", "/index.html", "/en/", "/de/{}.html", "/fr/{}", "/es/{}/", "/page/{}")


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Build `url` and `is_blocked` rows. Both classes use the same subdomains, domains and paths."""

    def build_labelled_urls(sites: list[str], is_blocked: bool) -> DataFrame:
        hosts = (f"{site}.{domain}" for site in sites for domain in _DOMAINS)
        urls = " ".join(
            f"https://{_SUBDOMAINS[n % len(_SUBDOMAINS)]}{host}{_PATHS[n % len(_PATHS)].format(n)}"
            for n, host in enumerate(hosts)
        )
        urls_df = spark.range(0, 1, 1, 1).select(
            F.explode(F.split(F.lit(urls), " ")).alias("url")
        )
        return urls_df.withColumn("is_blocked", F.lit(is_blocked))

    return build_labelled_urls(_BLOCKED_SITES, True).union(
        build_labelled_urls(_ALLOWED_SITES, False)
    )
