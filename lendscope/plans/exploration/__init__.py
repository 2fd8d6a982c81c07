"""Exploratory analysis of the loans: profiles, frequencies, histograms and samples."""
