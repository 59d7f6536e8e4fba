"""Jobs and analyses: each public function of (spark, root) reads the tables under ``root``."""
