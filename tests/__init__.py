"""Tests of the adtally library."""
