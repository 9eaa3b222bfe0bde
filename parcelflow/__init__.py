"""parcelflow: county property-roll analytics on Spark DataFrames.

Loads assessment rolls, builds point-in-time parcel histories and change
flags, groups owner portfolios, extracts tax bills from downloaded documents,
reports delinquencies and scores sale signals.
"""
