"""Spatial layer: maps postcode solar data and station weather to market regions via a grid."""
