"""Column helpers and the series layout that every ordered computation builds on."""
