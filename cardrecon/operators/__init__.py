"""Reusable relational operators: matching, coupons, profiles, balances and ranking."""
