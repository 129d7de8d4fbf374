"""DataFrame-to-DataFrame operators of the cleaning, population and forecast stages."""
