"""Analyses over typed crash tables; every function returns a lazy DataFrame.

``analyses``    the eight questions of the crash report and their variants
``quality``     audits of duplicates, orphans, conflicts and unreadable text
``profiles``    grouped counts and rates over persons, units and charges
``vehicles``    VIN checks, vehicle crash histories and VIN-linked crash groups
``comparisons`` harm by collision partner, expected injuries, factors and charges
``deliveries``  the units table brought up to date with later deliveries
``death_odds``  adjusted odds ratios of death per attribute
``approximate`` sketches: approximate distinct counts, quantiles, heavy VINs, sampling
``report``      the eight-analysis report and the job that writes it
``risk_model``  a logistic model of a unit's chance of a death
"""
