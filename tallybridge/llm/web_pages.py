"""Extraction of visible text, title and links from HTTP response bodies.

The regular expressions avoid backtracking, so even malformed markup is parsed in linear time.
"""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from tallybridge.llm.warc import MalformedRecordError, Message

MAX_DECOMPRESSED_BYTES = 2**27

# wbits values for streams with a gzip or zlib header, and for raw deflate streams.
_ZLIB_WBITS = (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)
# Elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|caption|dd|details|div|dl|dt|fieldset|figcaption|figure|"
    "footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|summary|table|td|th|title|"
    "tr|ul"
)
_REST_OF_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)(?=[\s/>]).*?(?:</\1\s*+>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})(?=[\s/>]){_REST_OF_TAG}", re.I)
_ANY_TAG = re.compile(rf"<[a-zA-Z/!?]{_REST_OF_TAG}")
_METADATA_TAG = re.compile(rf"<(a|area|link|img|iframe|meta)\s({_REST_OF_TAG})", re.I)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
_TITLE = re.compile(rf"<title(?=[\s>]){_REST_OF_TAG}([^<]*+)", re.I)
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w.:-]+)""", re.I)
_CHUNK_HEADER = re.compile(rb"\s*+([0-9a-fA-F]{1,8})[^\n]*+\n")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{16,}+;?")
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


@dataclass(frozen=True)
class Page:
    """A page's visible text (one line per block element), title, meta tags and links."""

    text: str
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response. Return None for other media types."""
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    content = _decode_text(
        _decompress(dechunk_body(response), response.get("Content-Encoding")),
        content_type,
    )
    return Page(content) if media_type == "text/plain" else parse_html(content)


def parse_html(markup: str) -> Page:
    """Strip scripts, styles, comments and tags, unescape entities, and collapse whitespace."""
    visible = _OVERLONG_REFERENCE.sub("�", _HIDDEN_CONTENT.sub("", markup))
    metas, links = [], []
    for tag, raw_attrs in _METADATA_TAG.findall(visible):
        attrs = {
            name.lower(): html.unescape("".join(v))
            for name, *v in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag.lower() == "meta":
            metas.append(attrs)
        elif url := attrs.get("href") or attrs.get("src"):
            links.append({"tag": tag.lower(), "url": url})
    title = _TITLE.search(visible)
    lines = (_strip_tags(block) for block in _BLOCK_TAG.split(visible) if block)
    return Page(
        "\n".join(filter(None, lines)), title and _strip_tags(title[1]), metas, links
    )


def dechunk_body(response: Message) -> bytes:
    """Decode chunked transfer encoding. A body stored without chunk framing is returned as is."""
    body = response.body
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return body
    chunks, position = [], 0
    while (header := _CHUNK_HEADER.match(body, position)) and (
        size := int(header[1], 16)
    ):
        position = header.end() + size
        chunks.append(body[header.end() : position])
    return b"".join(chunks) if header or chunks else body


def _strip_tags(markup: str) -> str:
    return " ".join(html.unescape(_ANY_TAG.sub("", markup)).split())


def _decompress(data: bytes, encoding: str | None) -> bytes:
    """Decompress data according to its Content-Encoding. A truncated stream gives partial output."""
    encoding = (encoding or "identity").lower()
    if encoding == "identity" or not data:
        return data
    for wbits in _ZLIB_WBITS if encoding in ("gzip", "x-gzip", "deflate") else ():
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(data, MAX_DECOMPRESSED_BYTES + 1)
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECOMPRESSED_BYTES:
            raise MalformedRecordError(
                f"the content unpacks to over {MAX_DECOMPRESSED_BYTES} bytes"
            )
        if decompressed or decompressor.eof:
            return decompressed
    raise MalformedRecordError(f"the content cannot be unpacked as {encoding}")


def _decode_text(data: bytes, content_type: str) -> str:
    """Decode using the BOM, the header charset or the in-page charset, falling back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BOM_ENCODINGS.items() if data.startswith(bom)
    ]
    for charset in [
        *bom_charsets,
        *_CHARSET.findall(f"{content_type} {data[:1024].decode('latin-1')}"),
    ]:
        try:
            return data.decode(charset, "replace")
        except (LookupError, ValueError):
            continue
    return data.decode(errors="replace")
