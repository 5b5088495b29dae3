"""Column-expression helpers: the alarm catalog, lenient JSON field rules and
text-to-type coercions.  Everything here builds JVM-side expressions."""
