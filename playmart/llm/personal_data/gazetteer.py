"""Lowercase word lists for the labelers. The defaults are minimal; pass larger lists if name detection matters."""

from __future__ import annotations

from dataclasses import dataclass


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Gazetteer:
    # Common given names and surnames in several languages.
    given_names: frozenset[str] = _words(
        """ahmed alice ana andrea anna antonio barbara carlos carmen charles daniel david elena elizabeth emily emma
        fatima hans james jane jean jennifer jessica john josé joseph juan julia karen klaus laura linda lisa luis
        maria marie mark mary michael mohammed olga patricia paul peter pierre priya richard robert sarah sophie
        stefan susan thomas wei william yuki"""
    )
    surnames: frozenset[str] = _words(
        """anderson becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia garcía gonzález
        ivanov jackson johnson jones khan kim kumar lee lópez martin martínez meyer miller moore moreau müller nguyen
        patel rodríguez rossi sánchez schmidt schneider silva singh smith tanaka taylor wagner wang weber williams
        wilson"""
    )
    # Words that mark a capitalised phrase as a location, organisation or other non-person entity.
    other_names: frozenset[str] = _words(
        """airport association avenue bank bridge city college company corporation county court foundation general
        group hospital hotel inc institute island lake license ltd museum national new north park policy prize
        public republic river road saint san school service south states station street the united university"""
    )
    street_types: frozenset[str] = _words(
        "avenue ave boulevard blvd drive lane road rd street st terrace"
    )
    # Common top-level domains.
    domains: frozenset[str] = _words("com de edu es eu fr gov info io net org uk")
    # Common IBAN country codes.
    bank_countries: frozenset[str] = _words(
        "at be ch de dk es fi fr gb ie it lu nl no pl pt se"
    )
    # Card number prefixes of the major networks.
    card_prefixes: tuple[str, ...] = (
        "34",
        "35",
        "37",
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "6011",
        "62",
        "65",
    )
