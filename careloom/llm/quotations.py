"""Convert threads with quoted replies into chat transcripts, using built-in SQL functions only.

Lines are grouped into passages by `>` quote level and split into sentences, which are normalised and
hashed. Each quoted sentence is joined to the message it first appeared in, which identifies the reply's
parent; passages that quote only sentence fragments fall back to word shingles. Reply trees are sorted
in preorder by pointer jumping along their Euler tours, so no task ever holds a whole conversation.
"""

from pyspark.sql import DataFrame

from careloom.functions.sql import literal
from careloom.llm.sieve import split_by_bloom_filter
from careloom.llm.storage import releasing_shuffles
from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import lookup_join
from careloom.operators.numbering import assign_ids, with_lag
from careloom.runtime import materialize, tidy

_LINE, _MARK = r"[^\n]*+\n", r"(?:[ \t]*+>)"
_CODE_FENCE_PATTERN = r"[ \t]*+(?:`{3,}+[^`\n]*+|~~~[^\n]*+)\n"
# A line such as "On Monday, Kim wrote:" that introduces a quotation, in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = rf"(?=[^\n]*+(?<=:)\n\n?{_MARK})(?=[^\n]*?(?:wrote|writes|schrieb|a écrit|escribió)){_LINE}\n?"
_QUOTE_START_PATTERN = rf"(?:{_ATTRIBUTION_PATTERN})?({_MARK}++)"
# A passage is a fenced code block, consecutive lines with the same quote prefix, or consecutive unquoted lines.
_PASSAGE_PATTERN = (
    rf"{_CODE_FENCE_PATTERN}(?:(?!{_CODE_FENCE_PATTERN}){_LINE})*+(?:{_LINE})?"
    rf"|{_QUOTE_START_PATTERN}{_LINE}(?:\1(?!{_MARK}){_LINE})*+"
    rf"|(?:(?!{_CODE_FENCE_PATTERN}|{_MARK}|{_ATTRIBUTION_PATTERN}){_LINE})++"
)
_PASSAGES_EXPR = (
    f"regexp_extract_all(concat(text, '\\n'), {literal(_PASSAGE_PATTERN)}, 0)"
)
_QUOTE_LEVEL_EXPR = (
    f"regexp_count(regexp_extract(passage, {literal('^' + _QUOTE_START_PATTERN)}), '>')"
)
_UNQUOTED_BODY_EXPR = "regexp_replace(passage, {}, '')".format(
    literal(rf"(?md)\A{_ATTRIBUTION_PATTERN}|^{_MARK}++")
)
_SHINGLE_WORDS = 3
_SENTENCE_END_PATTERN = literal(r"\n[ \t]*+\n|[.!?]\s")
_NON_WORD_PATTERN = literal(r"[^\p{L}\p{N}]+")
_HOPS_PER_PASS = 3
_SIBLINGS_PER_TASK = 1 << 16


@tidy
def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotations from each message and compute its position in the conversation's reply tree.

    `messages` has `conv_id`, `turn`, `role` and `text`. A message's parent is the earlier message in its conversation
    that it quotes at the shallowest level; ties go to the most heavily quoted message, then to the latest.
    A `>` passage is a quotation if at least half of it matches earlier text, by sentences or else by three-word
    shingles, ignoring case, punctuation and line breaks. Unmatched passages and fenced code stay in the text.
    A message with no matched quotation replies to the previous message and has a null `quote_level`.

    `position` is the zero-based preorder index: each message is followed by its replies, earliest first.
    `reply_to` is the parent's turn and `depth` is the distance from the root message.

    Rows are not deduplicated. Null `conv_id`s form one conversation, null turns sort last, ties on turn
    are broken by role and text hash, and null text is treated as empty. Other columns are ignored.
    """
    messages = messages.selectExpr(
        "conv_id",
        "turn",
        "role",
        "replace(coalesce(text, ''), '\\r\\n', '\\n') AS text",
    )
    with releasing_shuffles(messages.sparkSession):
        numbered = assign_ids(
            messages, ["conv_id", "turn", "role", "md5(text)"], "message"
        )
        previous = numbered.selectExpr(
            "message + 1 AS message", "struct(conv_id) AS previous"
        )
        with_previous = numbered.select("message", "conv_id").join(
            previous, "message", "left"
        )
        has_previous = "previous IS NOT NULL AND previous.conv_id <=> conv_id"
        replies = materialize(
            with_previous.join(
                _resolve_quoted_messages(numbered), "message", "left"
            ).selectExpr(
                "message",
                f"coalesce(original, IF({has_previous}, message - 1, NULL)) AS parent",
                "quote_level",
                "untraced",
            )
        )
        parent_turns = materialize(
            numbered.selectExpr("message AS parent", "turn AS reply_to")
        )
        reply_tree = lookup_join(replies, parent_turns, ["parent"], "left").join(
            _compute_preorder(replies), "message"
        )
    keep_passage = f"(passage, place) -> {_QUOTE_LEVEL_EXPR} = 0 OR array_contains(untraced, place)"
    unquoted = numbered.join(reply_tree, "message").selectExpr(
        "*",
        f"explode(array(array_join(filter({_PASSAGES_EXPR}, {keep_passage}), ''))) AS own",
    )
    cleaned_text = "btrim(regexp_replace(own, '\\n\\n\\n+', '\\n\\n'), '\\n')"
    return unquoted.selectExpr(
        *"conv_id position turn role reply_to depth quote_level".split(),
        f"IF(octet_length(own) > octet_length(text), text, {cleaned_text}) AS text",
    )


def format_conversations(
    linked_messages: DataFrame, *, part_messages: int = 256
) -> DataFrame:
    """Format `link_replies` output as ChatML, with a `transcript` and its `messages` per `conv_id` and `part`.

    Conversations are split into parts of at most `part_messages` messages to bound row size without
    truncation. `n_linked` counts the messages linked by a quotation. A null role is rendered as "unknown".
    Special tokens such as `<|im_end|>` in a role or text are backslash-escaped to prevent message injection.
    """
    parts = aggregate(
        linked_messages,
        ["conv_id", f"position DIV {part_messages} AS part"],
        "count(*) AS n_messages",
        "count(quote_level) AS n_linked",
        "sort_array(collect_list(struct(position, turn, role, reply_to, depth, text))) AS ordered",
    )
    content = (
        "concat(translate(coalesce(one.role, 'unknown'), '\\n', ' '), '\\n', one.text)"
    )
    token_pattern = literal(r"<\|(\w+)\|>")
    escaped = literal(r"<\\|$1\\|>")
    rendered = f"concat('<|im_start|>', regexp_replace({content}, {token_pattern}, {escaped}), '<|im_end|>\\n')"
    return parts.selectExpr(
        "* EXCEPT (ordered)",
        "transform(ordered, one -> struct(one.turn, one.role, one.reply_to, one.depth)) AS messages",
        f"array_join(transform(ordered, one -> {rendered}), '') AS transcript",
    )


def _resolve_quoted_messages(numbered: DataFrame) -> DataFrame:
    """Find the parent (`original`), `quote_level` and `untraced` passages of each message with quoted text."""
    messages = numbered.selectExpr("message", "xxhash64(conv_id) AS thread", "text")
    matches = _trace_quote_sources(_hash_sentences(messages))
    unmatched = matches.filter("NOT is_traced")
    if not unmatched.isEmpty():
        shingle_matches = _trace_quote_sources(
            _word_shingles(split_by_bloom_filter(messages, unmatched, "thread")[0])
        )
        matches = matches.unionByName(
            shingle_matches.join(unmatched, ["message", "place"], "left_semi")
        )
    source_weights = aggregate(
        matches.repartition("message"),
        ["message", "level", "IF(is_traced, original, NULL) AS original"],
        "sum(weight) AS weight",
        "collect_set(place) AS places",
    )
    quoted_indices, matched_indices = (
        f"flatten(collect_list({expr}))"
        for expr in ("places", "nvl2(original, places, NULL)")
    )
    best_matches = aggregate(
        source_weights,
        ["message"],
        "max(struct(-level AS height, weight, original)) FILTER (WHERE original IS NOT NULL) AS best",
        f"array_except({quoted_indices}, {matched_indices}) AS untraced",
    )
    return best_matches.selectExpr(
        "message", "best.original", "-best.height AS quote_level", "untraced"
    )


def _split_passages(messages: DataFrame) -> DataFrame:
    """Split messages into passages with an index (`place`), a quote `level` and a `body` without quote prefixes."""
    passages = messages.selectExpr(
        "message", "thread", f"posexplode({_PASSAGES_EXPR}) AS (place, passage)"
    )
    with_level = passages.selectExpr("*", f"{_QUOTE_LEVEL_EXPR} AS level")
    return with_level.selectExpr(
        "* EXCEPT (passage)", f"IF(level = 0, passage, {_UNQUOTED_BODY_EXPR}) AS body"
    )


def _hash_sentences(messages: DataFrame) -> DataFrame:
    sentences = _split_passages(messages).selectExpr(
        "* EXCEPT (body)", f"explode(split(body, {_SENTENCE_END_PATTERN})) AS sentence"
    )
    normalised = f"lower(regexp_replace(sentence, {_NON_WORD_PATTERN}, ''))"
    non_empty = sentences.selectExpr(
        "* EXCEPT (sentence)", f"explode(array({normalised})) AS letters"
    ).filter("letters != ''")
    return non_empty.selectExpr(
        "* EXCEPT (letters)",
        "xxhash64(thread, letters) AS digest",
        "length(letters) AS weight",
    )


def _word_shingles(messages: DataFrame) -> DataFrame:
    words = f"explode(array(array_remove(split(lower(body), {_NON_WORD_PATTERN}), ''))) AS words"
    tokenized = (
        _split_passages(messages)
        .selectExpr("* EXCEPT (body)", words)
        .filter(f"size(words) >= {_SHINGLE_WORDS}")
    )
    shingle = f"struct(xxhash64(thread, slice(words, at, {_SHINGLE_WORDS})) AS digest, length(words[at]) AS weight)"
    shingles = f"inline(transform(sequence(1, size(words) - {_SHINGLE_WORDS - 1}), at -> {shingle}))"
    return tokenized.selectExpr("* EXCEPT (words)", shingles)


def _trace_quote_sources(hashes: DataFrame) -> DataFrame:
    """Sum each quoted passage's `weight` by source message (`original`); `is_traced` means at least half matched."""
    hashes = materialize(hashes)
    spans = aggregate(
        hashes,
        ["digest"],
        "min(message) AS original",
        "max(IF(level > 0, message, 0)) AS last_quoted",
    )
    originals = materialize(spans.filter("original < last_quoted").drop("last_quoted"))
    joined = lookup_join(
        hashes.filter("level > 0"), originals, ["digest"], "left"
    ).repartition("message")
    passage_keys = ["message", "thread", "place", "level"]
    matches = aggregate(
        joined,
        [*passage_keys, "nullif(original, message) AS original"],
        "sum(weight) AS weight",
    )
    net_matched_weight = (
        "sum(nvl2(original, weight, -weight)) OVER (PARTITION BY message, place)"
    )
    return materialize(
        matches.selectExpr("*", f"{net_matched_weight} >= 0 AS is_traced")
    )


def _compute_preorder(replies: DataFrame) -> DataFrame:
    """Compute each message's preorder `position` and `depth` in the tree defined by `parent`.

    The Euler tour enters message m at `stop` 2m and exits at 2m + 1. Each tour node links to its predecessor,
    and prefix sums along those links count the messages entered (position) and not yet exited (depth).
    """
    bucket_expr = f"message DIV {_SIBLINGS_PER_TASK}"
    children = replies.filter("parent IS NOT NULL").select("message", "parent")
    siblings = with_lag(
        children, ["parent"], ["message"], "message", "elder", stretch=bucket_expr
    )
    last_children = aggregate(
        children, ["parent AS message"], "max(message) AS youngest"
    )
    tour_nodes = [
        replies.filter("parent IS NULL").selectExpr(
            "2 * message", "CAST(NULL AS BIGINT)", "0L", "0L"
        ),
        siblings.selectExpr(
            "2 * message", "coalesce(2 * elder + 1, 2 * parent)", "1L", "1L"
        ),
        replies.join(last_children, "message", "left").selectExpr(
            "2 * message + 1", "coalesce(2 * youngest + 1, 2 * message)", "0L", "-1L"
        ),
    ]
    nodes = materialize(
        union_all(df.toDF("stop", "link", "position", "depth") for df in tour_nodes)
    )
    resolved: list[DataFrame] = []
    while not nodes.filter("link IS NOT NULL AND stop % 2 = 0").isEmpty():
        predecessors = union_all([*resolved, nodes]).selectExpr(
            "stop AS link", "struct(link, position, depth) AS behind"
        )
        resolved.append(nodes.filter("link IS NULL"))
        nodes = nodes.filter("link IS NOT NULL")
        for _ in range(_HOPS_PER_PASS):
            # Give each resolved node a unique join key that matches nothing, to avoid skew on null keys.
            keyed_nodes = nodes.selectExpr(
                "stop", "coalesce(link, -stop) AS link", "position", "depth"
            )
            nodes = keyed_nodes.join(predecessors, "link", "left").selectExpr(
                "stop",
                "behind.link",
                "position + coalesce(behind.position, 0) AS position",
                "depth + coalesce(behind.depth, 0) AS depth",
            )
        nodes = materialize(nodes)
    return (
        union_all([*resolved, nodes])
        .filter("stop % 2 = 0")
        .selectExpr("stop DIV 2 AS message", "position", "depth")
    )
