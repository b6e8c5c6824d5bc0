"""Exploratory analysis of the raw tables: profiles, previews, samples and simple lists."""
