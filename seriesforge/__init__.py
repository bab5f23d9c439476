"""A Spark refinery for keyed economic time series.

Raw API answers land as bronze envelopes (one per series and run date), are refined into silver
(one clean observation per series and date) and rolled up into gold (monthly statistics with
month-over-month change), and feed reporting, audit and vintage queries. Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions.
"""
