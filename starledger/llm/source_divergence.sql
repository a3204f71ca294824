-- How far the word use of each source departs from other sources of its language, and on which words.
with texts as (
  select row_number() over () as doc, coalesce(lang, '') as lang, coalesce(source, '') as source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
  from documents
),
words as (
  select lang, source, doc, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from texts
),
kept as (
  select lang, term from words group by lang, term having count(distinct doc) >= 10
),
sizes as (
  select lang, count(*) as v from kept group by lang
),
used as (
  select lang, source, term, count(*) as n from words join kept using (lang, term) group by all
),
sources as (
  select lang, source, coalesce(v, 0) as v, coalesce(total, 0) as total
  from (select distinct lang, source from texts)
  left join sizes using (lang)
  left join (select lang, source, sum(n) as total from used group by all) using (lang, source)
),
shares as (
  select s.lang, s.source, k.term, coalesce(u.n, 0) as n,
    1 + (1000000000::hugeint * (coalesce(u.n, 0) + 2)) // (s.total + 2 * s.v) as p
  from sources s join kept k on k.lang = s.lang
  left join used u on u.lang = s.lang and u.source = s.source and u.term = k.term
),
general as (
  select lang, term, 1 + (1000000000::hugeint * (n + 2)) // (sum(n) over (partition by lang) + 2 * v) as q
  from (select lang, term, sum(n) as n from used group by all) join sizes using (lang)
),
pairs as (
  select a.lang, a.source, b.source as item, coalesce(d.value, 0) as value
  from sources a join sources b on a.lang = b.lang and a.source <> b.source
  left join (
    select x.lang, x.source, y.source as item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) as value
    from shares x join shares y on x.lang = y.lang and x.term = y.term and x.source <> y.source
    group by all
  ) d on d.lang = a.lang and d.source = a.source and d.item = b.source
),
parts as (
  select lang, source, 'pair' as part, item, value from pairs
  union all
  select lang, source, 'term', term, (p - q) * (p - q) // (p + q)
  from shares join general using (lang, term) where n > 0 and p > q
),
ranked as (
  select *, row_number() over (partition by lang, source, part order by value desc, item) as rank from parts
)
select lang, source, part, item, value::bigint as value, rank::int as rank
from ranked where part = 'pair' or rank <= 10
